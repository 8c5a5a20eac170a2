"""Text snippets for the DuckDB statements that check the jobs.

DuckDB divides decimals in double precision, so the checking statements round with
integer arithmetic: for integer n and d, n / d to s places, halves away from zero, is
sign(n) * ((2 |n| 10^s + d) div 2d) / 10^s.
"""

from __future__ import annotations


def round_ratio(n: str, d: str, s: int, k: int = 0) -> str:
    """n / (d * 10^k) rounded half away from zero to s places, as a DuckDB expression; NULL when d = 0.

    `n` holds the sum in units of 10^-k (for example hundredths of a percent with k = 2).
    """
    num = f"CAST(({n}) AS HUGEINT)"
    den = f"CAST(({d}) AS HUGEINT)"
    scale = 10**s
    unit = 10**k
    return (
        f"(sign({num}) * ((2 * abs({num}) * {scale} + {den} * {unit}) // nullif(2 * {den} * {unit}, 0))"
        f" / {scale}.0)"
    )


def round_mean_hundredths(col: str, s: int) -> str:
    """Mean of a two-decimal column, rounded half away from zero to s places."""
    return round_ratio(f"sum(CAST(round({col} * 100) AS HUGEINT))", f"count({col})", s, 2)


def round_mean_int(col: str, s: int) -> str:
    """Mean of an integer column, rounded half away from zero to s places."""
    return round_ratio(f"sum({col})", f"count({col})", s)


def round_pct(part: str, whole: str, s: int) -> str:
    """100 * part / whole, rounded half away from zero to s places."""
    return round_ratio(f"100 * ({part})", whole, s)


# Rows of plays delivered once.
PLAYS_ONCE = "(SELECT DISTINCT * FROM plays)"
RATINGS_ONCE = "(SELECT DISTINCT * FROM ratings)"
PAYMENTS_ONCE = "(SELECT DISTINCT * FROM payments)"
FAVORITES_ONCE = "(SELECT DISTINCT * FROM favorites)"
AS_OF = "TIMESTAMP '2026-07-01 00:00:00'"


def months_between(later: str, earlier: str) -> str:
    """Fractional months from `earlier` to `later`: whole months, plus the rest over 31-day months.

    Whole when both fall on the same day of month or both on a month's last day.
    """
    a, b = later, earlier
    whole = f"((year({a}) - year({b})) * 12 + month({a}) - month({b}))"
    secs = (
        f"((day({a}) - day({b})) * 86400 + (hour({a}) * 3600 + minute({a}) * 60 + second({a}))"
        f" - (hour({b}) * 3600 + minute({b}) * 60 + second({b})))"
    )
    return (
        f"(CASE WHEN day({a}) = day({b}) OR (day({a}) = day(last_day({a})) AND day({b}) = day(last_day({b})))"
        f" THEN CAST({whole} AS DOUBLE) ELSE {whole} + {secs} / 2678400.0 END)"
    )


def whole_days(since: str, until: str) -> str:
    """Whole 24-hour periods from `since` to `until`, truncated toward zero."""
    return f"CAST(date_diff('microsecond', {since}, {until}) // 86400000000 AS INT)"
