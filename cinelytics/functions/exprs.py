"""Column expressions shared by the jobs.

Means and ratios stay in decimal arithmetic: `sum / count` on decimals keeps over twenty
fractional digits, so the final half-away-from-zero rounding is exact. `avg` would first
cut the mean to six places and could round a value just below a half the wrong way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_ts(value: str) -> Column:
    """A `timestamp_ntz` literal, e.g. as_ts('2026-07-01 00:00:00')."""
    return F.lit(value).cast("timestamp_ntz")


def exact_mean(total: Column, count: Column, scale: int, precision: int) -> Column:
    """total / count rounded half away from zero to `scale` places; NULL when count is 0."""
    mean = F.try_divide(total, count.cast("decimal(20,0)"))
    return F.round(mean, scale).cast(f"decimal({precision},{scale})")


def exact_ratio(part: Column, whole: Column, scale: int, precision: int, factor: int = 100) -> Column:
    """factor * part / whole rounded half away from zero; NULL when whole is 0."""
    num = (part.cast("decimal(20,0)") * F.lit(factor).cast("decimal(5,0)")).cast("decimal(25,0)")
    return F.round(F.try_divide(num, whole.cast("decimal(20,0)")), scale).cast(f"decimal({precision},{scale})")


def whole_days(since: Column, until: Column) -> Column:
    """Whole 24-hour periods from `since` to `until`, truncated toward zero."""
    return F.timestamp_diff("DAY", since, until).cast("int")


def months_since(since: Column, until: Column) -> Column:
    """Fractional calendar months from `since` to `until` (31-day month for the remainder)."""
    return F.months_between(until, since, roundOff=False)


def play_minutes(duration_min: Column, progress_pct: Column) -> Column:
    """Minutes watched in one play: duration * progress / 100, rounded half away from zero."""
    return F.round(duration_min.cast("decimal(10,0)") * progress_pct / F.lit(100), 0).cast("bigint")


def raw_minutes(duration_min: Column, progress_pct: Column) -> Column:
    """Unrounded minutes watched in one play, exact in decimal."""
    return duration_min.cast("decimal(10,0)") * progress_pct / F.lit(100)


def decode(value: Column, pairs: list[tuple[object, object]], default: object = None) -> Column:
    """The result paired with the first search value equal to `value`, else `default`.

    Unlike a plain CASE, a NULL search value matches a NULL `value`.
    """
    expr = None
    for search, result in pairs:
        cond = value.eqNullSafe(F.lit(search))
        expr = F.when(cond, F.lit(result)) if expr is None else expr.when(cond, F.lit(result))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def concat_text(*parts: Column) -> Column:
    """Concatenation where a NULL part counts as empty text (never NULL as a whole)."""
    return F.concat_ws("", *parts)


def amount_text(amount: Column) -> Column:
    """A money amount as whole units with thousands separators, rounded half away from zero first."""
    return F.format_number(F.round(amount, 0), 0)


def fixed_width(text: Column, width: int, pad: str = " ") -> Column:
    """Text cut or right-padded to exactly `width` characters."""
    return F.rpad(F.substring(F.coalesce(text, F.lit("")), 1, width), width, pad)


def day_text(ts: Column) -> Column:
    """A timestamp's calendar day as DD/MM/YYYY."""
    return F.date_format(ts, "dd/MM/yyyy")
