"""Column expressions shared by the operators."""

from candlewick.functions.columns import (
    band,
    first_token,
    nan_to_null,
    ratio,
    week_end,
)

__all__ = ["band", "first_token", "nan_to_null", "ratio", "week_end"]
