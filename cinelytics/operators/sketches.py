"""One-pass approximate reports: distinct viewers, progress quantiles and heavy titles per month.

Each is a single aggregation with partial (map-side) sketches: HyperLogLog++ for distinct
counts, the Greenwald-Khanna summary behind `percentile_approx` for quantiles, frequent-items
counters for heavy titles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.sources.tables import Tables


def approx_viewers_by_title(t: Tables, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct profiles per played title (HyperLogLog++, relative standard deviation `rsd`)."""
    return t.plays.groupBy("content_id").agg(
        F.approx_count_distinct("profile_id", rsd=rsd).cast("bigint").alias("viewers_estimate")
    )


def approx_progress_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Per device: non-null progress values and estimated 50th and 90th percentiles."""
    df = t.once("plays").where(F.col("progress_pct").isNotNull())
    q = F.percentile_approx(F.col("progress_pct").cast("double"), [0.5, 0.9], accuracy)
    return df.groupBy("device").agg(F.count(F.lit(1)).alias("plays"), q.alias("q")).select(
        "device", "plays", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def approx_top_titles_by_month(t: Tables, share: float = 0.015, tracked: int = 4096) -> DataFrame:
    """Per calendar month of start, the titles holding at least `share` of that month's plays.

    A frequent-items sketch of `tracked` counters per month is off by at most 3.5 / `tracked` of
    the month's plays. With the defaults every title at 2% or more is reported and none under 1%.
    """
    months = t.once("plays", "started_at", "content_id").groupBy(F.trunc(F.to_date("started_at"), "month").alias("play_month")).agg(
        F.count(F.lit(1)).alias("_month"), F.expr(f"approx_top_k(content_id, {int(1 / share) + 1}, {tracked})").alias("_top")
    )
    found = months.select("play_month", "_month", F.inline("_top").alias("content_id", "plays_estimate"))
    return found.where(F.col("plays_estimate") >= F.col("_month") * F.lit(share)).select("play_month", "content_id", "plays_estimate")
