"""Scalar helpers keep the service's conventions where Spark's defaults differ."""

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from cinelytics.functions.exprs import amount_text, concat_text, day_text, decode, fixed_width, whole_days


def test_scalar_helpers(spark):
    df = spark.createDataFrame(
        [
            ("SUCCESS", None, Decimal("14900.50"), datetime.datetime(2026, 3, 1, 23, 0), datetime.datetime(2026, 3, 2, 1, 0)),
            (None, "Ana", Decimal("-0.50"), datetime.datetime(2026, 3, 1, 1, 0), datetime.datetime(2026, 3, 3, 0, 59)),
        ],
        "status string, name string, amount decimal(8,2), a timestamp_ntz, b timestamp_ntz",
    )
    rows = df.select(
        decode(F.col("status"), [("SUCCESS", "paid"), (None, "unknown")], "other").alias("label"),
        concat_text(F.lit("Hola "), F.col("name")).alias("greeting"),
        amount_text(F.col("amount")).alias("amount_text"),
        fixed_width(F.col("name"), 5, ".").alias("padded"),
        day_text(F.col("a")).alias("day"),
        whole_days(F.col("a"), F.col("b")).alias("days"),
    ).collect()
    assert [tuple(r) for r in rows] == [
        ("paid", "Hola ", "14,901", ".....", "01/03/2026", 0),
        ("unknown", "Hola Ana", "-1", "Ana..", "01/03/2026", 1),
    ]
