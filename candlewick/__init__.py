"""candlewick: technical indicators and market screens as Spark jobs.

Price bars for any number of equities or crypto markets live in one long
table keyed by (symbol, ts).  Indicators are window functions over each
series, rules are boolean columns, and screens publish their matches as
partitioned signal tables and alert digests.
"""

__all__ = ["session", "schemas"]
