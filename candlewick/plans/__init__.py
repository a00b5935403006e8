"""Query plans: indicator tables, screens, alerts, audits and research views."""
