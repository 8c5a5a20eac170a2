"""Column expressions shared by the jobs: exact rounding, elapsed time, minutes watched, text.

Most of the service's scalar rules are Spark built-ins used directly in the operators
(`when`, `coalesce`, `try_divide`, `round` on decimals, `%`, `year`, `month`, `to_date`,
`add_months`, `make_dt_interval`, `upper`, `element_at`, `size`). The helpers here cover
the cases where the service's convention differs from Spark's default.
"""

from cinelytics.functions.exprs import (
    amount_text,
    as_ts,
    concat_text,
    day_text,
    decode,
    exact_mean,
    exact_ratio,
    fixed_width,
    months_since,
    play_minutes,
    whole_days,
)

__all__ = [
    "amount_text",
    "as_ts",
    "concat_text",
    "day_text",
    "decode",
    "exact_mean",
    "exact_ratio",
    "fixed_width",
    "months_since",
    "play_minutes",
    "whole_days",
]
