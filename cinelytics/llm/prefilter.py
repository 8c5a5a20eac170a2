"""Leaving out rows that can't find a partner before a join moves their texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_BITS = 18  # 2**18 cells of 64 bits each: the table's size is fixed


def may_match(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The rows of `rows` whose `key`, a 64-bit hash, may be one of the column `key` of `keys`.

    All rows with a partner stay. The others go, but for those that share a bit with one: few
    while there are under some ten million keys, more the more there are.
    """
    cell = F.shiftrightunsigned(key, 64 - CELL_BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(`{key}`, {64 - CELL_BITS - 6}) & 63 AS int))")
    table = keys.groupBy(cell.alias("_cell")).agg(F.bit_or(bit).alias("_bits"))
    marked = rows.join(F.broadcast(table), cell == F.col("_cell"))
    return marked.where(F.col("_bits").bitwiseAND(bit) != 0).select(*rows.columns)
