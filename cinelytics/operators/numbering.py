"""Positions, ranks and running values in a total order without funnelling rows through one task.

Rows are range-partitioned and sorted, the sorted frame is checkpointed so that its
partitions are fixed, and each row's value combines what its own partition holds before
it with a carry from earlier partitions. The carries come from one summary row per
partition (and group), so no step ever holds a whole group or the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.session import checkpoint_dir


def positions(
    df: DataFrame, order: list[Column], name: str = "position", start: Column | int = 1, partitions: int | None = None
) -> DataFrame:
    """Add `name`: start, start + 1, ... following `order`, which must be a total order on the rows."""
    checkpoint_dir(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    fixed = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    ).checkpoint(eager=True)
    # monotonically_increasing_id puts the partition id in the upper 31 bits.
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    sizes = fixed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    out = fixed.join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.coalesce(F.col("_before"), F.lit(0)) + local + start_col).cast("bigint")
    )
    return out.drop("_pid", "_mid", "_before")


def ranks_within(df: DataFrame, groups: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """Add `name`: 1, 2, ... within each group of `groups`, following `order` (a total order inside a group).

    Meant for few groups that grow with the data, which a window would put in one task each.
    Rows get positions in the total order (group, order) from a distributed sort, and a row's
    rank is its position less its group's first position; only one row per group is
    aggregated for those.
    """
    placed = positions(df, [F.col(g).asc() for g in groups] + order, name="_gpos")
    first = placed.groupBy(*groups).agg(F.min("_gpos").alias("_first"))
    ranked = placed.join(first, groups).withColumn(name, (F.col("_gpos") - F.col("_first") + 1).cast("int"))
    return ranked.drop("_gpos", "_first")


def scan_within(
    df: DataFrame, group: str, order: str, sums: dict[str, Column] | None = None, lasts: dict[str, Column] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Running values over the earlier rows of the same group, in `order` (unique inside a group).

    For each `name: expr` of `sums`, `name` is the sum of `expr` over the group's rows before
    this one (0 for the first); for each of `lasts`, the last non-null `expr` before it.
    The rows are cut into range chunks of (group, order), so that a large group spreads over
    many tasks: each chunk is scanned on its own and adds the carry of the group's earlier
    chunks, which a window over one summary row per chunk provides.
    """
    sums, lasts = dict(sums or {}), dict(lasts or {})
    values = [e.alias(f"_v_{n}") for n, e in {**sums, **lasts}.items()]
    checkpoint_dir(df.sparkSession)
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid = df.select("*", *values).repartitionByRange(n_parts, group, order).withColumn(
        "_pid", F.spark_partition_id()
    ).checkpoint(eager=True)
    local = Window.partitionBy("_pid", group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    for n in sums:
        laid = laid.withColumn(f"_l_{n}", F.coalesce(F.sum(f"_v_{n}").over(local), F.lit(0)))
    for n in lasts:
        laid = laid.withColumn(f"_l_{n}", F.last(f"_v_{n}", ignorenulls=True).over(local))
    chunk_aggs = [F.sum(f"_v_{n}").alias(f"_c_{n}") for n in sums]
    chunk_aggs += [F.max_by(f"_v_{n}", F.when(F.col(f"_v_{n}").isNotNull(), F.col(order))).alias(f"_c_{n}") for n in lasts]
    chunks = laid.groupBy(group, "_pid").agg(*chunk_aggs)
    earlier = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = [F.coalesce(F.sum(f"_c_{n}").over(earlier), F.lit(0)).alias(f"_k_{n}") for n in sums]
    carry_cols += [F.last(f"_c_{n}", ignorenulls=True).over(earlier).alias(f"_k_{n}") for n in lasts]
    carry = chunks.select(group, "_pid", *carry_cols)
    out = laid.join(carry, [group, "_pid"], "left")
    for n in sums:
        out = out.withColumn(n, F.col(f"_k_{n}") + F.col(f"_l_{n}"))
    for n in lasts:
        out = out.withColumn(n, F.coalesce(F.col(f"_l_{n}"), F.col(f"_k_{n}")))
    helpers = [f"_{p}_{n}" for n in {**sums, **lasts} for p in ("v", "l", "k")]
    return out.drop("_pid", *helpers)
