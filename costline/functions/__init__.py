"""Column expressions shared by the reports and table jobs."""

from costline.functions.dates import month_start, utc_date, week_ending
from costline.functions.exact import exact_mean, pct, per, ratio
from costline.functions.text import avatar_color, normalize_key, spread_nulls, title_case

__all__ = [
    "avatar_color",
    "exact_mean",
    "month_start",
    "normalize_key",
    "pct",
    "per",
    "ratio",
    "spread_nulls",
    "title_case",
    "utc_date",
    "week_ending",
]
