from pyspark.sql import functions as F

from cinelytics.llm.prefilter import may_match


def test_partners_stay_and_most_others_go(spark):
    rows = spark.range(20_000).select("id", F.xxhash64("id").alias("key"), F.lit("kept").alias("cell"))
    keys = rows.where("id % 10 = 0")
    left = may_match(rows, "key", keys.unionByName(keys))
    assert left.columns == rows.columns and left.where("id % 10 = 0").count() == keys.count()
    assert left.count() < 2_100
    assert may_match(rows, "key", keys.where("false")).count() == 0
