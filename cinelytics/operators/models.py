"""Learned models: star prediction from profile and title factors, and account churn scoring.

Both train with Spark ML on executors; features are built with joins and aggregations.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.functions.exprs import as_ts, months_since, whole_days
from cinelytics.operators.numbering import positions
from cinelytics.sources.tables import Tables

AS_OF = "2026-07-01 00:00:00"


def latest_ratings(t: Tables) -> DataFrame:
    """One valid (1-5 star) rating per (profile, title): the latest, then the largest rating_id."""
    r = t.once("ratings").where(F.col("stars").between(1, 5))
    win = r.groupBy("profile_id", "content_id").agg(
        F.max_by(F.struct("rating_id", "stars"), F.struct("rated_at", "rating_id")).alias("w")
    )
    return win.select("profile_id", "content_id", F.col("w.rating_id").alias("rating_id"), F.col("w.stars").alias("stars"))


def _dense_index(ids: DataFrame, col: str, name: str) -> DataFrame:
    """Map each distinct id to 0, 1, 2, ... (ALS takes integer ids)."""
    return positions(ids.select(col).distinct(), [F.col(col).asc()], name=name, start=0).withColumn(
        name, F.col(name).cast("int")
    )


def _biases(train: DataFrame, reg: float) -> tuple[Column, DataFrame, DataFrame]:
    mu = train.agg(F.avg(F.col("stars").cast("double"))).scalar()
    withmu = train.withColumn("mu", mu)
    bi = withmu.groupBy("content_id").agg(
        (F.sum(F.col("stars") - F.col("mu")) / (F.count(F.lit(1)) + F.lit(reg))).alias("bi")
    )
    bu = withmu.join(bi, "content_id").groupBy("profile_id").agg(
        (F.sum(F.col("stars") - F.col("mu") - F.col("bi")) / (F.count(F.lit(1)) + F.lit(reg))).alias("bu")
    )
    return mu, bi, bu


def _with_baseline(df: DataFrame, mu: Column, bi: DataFrame, bu: DataFrame) -> DataFrame:
    out = df.withColumn("mu", mu).join(bi, "content_id", "left").join(bu, "profile_id", "left")
    return out.withColumn("base", F.col("mu") + F.coalesce("bi", F.lit(0.0)) + F.coalesce("bu", F.lit(0.0)))


def _fit_predict(train: DataFrame, test: DataFrame, level: int, rank: int, reg: float, seed: int) -> DataFrame:
    """level 0: training mean; 1: plus title and profile biases; 2: plus ALS factors of the residual."""
    mu, bi, bu = _biases(train, 25.0)
    scored = _with_baseline(test, mu, bi, bu)
    if level == 0:
        scored = scored.withColumn("base", F.col("mu"))
    if level == 2:
        resid = _with_baseline(train, mu, bi, bu).withColumn("resid", F.col("stars") - F.col("base"))
        als = ALS(rank=rank, regParam=reg, maxIter=10, userCol="u", itemCol="i", ratingCol="resid",
                  coldStartStrategy="nan", seed=seed, nonnegative=False)
        model = als.fit(resid.select("u", "i", "resid"))
        scored = model.transform(scored).withColumn(
            "base", F.col("base") + F.when(F.isnan("prediction"), 0.0).otherwise(F.col("prediction"))
        ).drop("prediction")
    return scored.withColumn("predicted", F.least(F.lit(5.0), F.greatest(F.lit(1.0), F.col("base"))))


def _rmse(df: DataFrame) -> float:
    return df.agg(F.sqrt(F.avg((F.col("predicted") - F.col("stars")) ** 2)).alias("e")).first()["e"]


def rating_model(t: Tables, rank: int = 8, reg: float = 0.3, seed: int = 7) -> DataFrame:
    """Predict stars for held-out pairs (rating_id mod 10 = 0) from the rest.

    Three models of growing detail are fitted on most of the training data and compared on a
    validation slice of it (rating_id mod 10 = 1): the training mean; plus regularised title
    and profile biases; plus ALS factors of the remaining residual. The best is refitted on
    all training pairs. Unseen profiles or titles fall back to the terms that exist.
    Predictions are clipped to 1-5.
    """
    data = latest_ratings(t)
    users = _dense_index(data, "profile_id", "u")
    items = _dense_index(data, "content_id", "i")
    data = data.join(users, "profile_id").join(items, "content_id").checkpoint()
    test = data.where(F.col("rating_id") % 10 == 0)
    train = data.where(F.col("rating_id") % 10 != 0)
    fit_part = train.where(F.col("rating_id") % 10 != 1)
    valid = train.where(F.col("rating_id") % 10 == 1)
    errors = {level: _rmse(_fit_predict(fit_part, valid, level, rank, reg, seed)) for level in (0, 1, 2)}
    best = min(errors, key=lambda level: (errors[level], level))
    out = _fit_predict(train, test, best, rank, reg, seed)
    return out.select("profile_id", "content_id", "stars", "predicted")


def churn_features(t: Tables, as_of: str = AS_OF) -> DataFrame:
    """Per account: payment, viewing and tenure features known at as_of (status itself excluded)."""
    now = as_ts(as_of)
    pays = t.once("payments").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(F.col("status") == "SUCCESS").alias("successes"),
        F.count_if(F.col("status") == "FAILED").alias("failures"),
        F.max(F.when(F.col("status") == "SUCCESS", F.col("paid_at"))).alias("last_success"),
        F.max("paid_at").alias("last_attempt"),
    )
    owners = t.profiles.select("profile_id", "user_id")
    recent = now - F.expr("INTERVAL 90 DAYS")
    plays = t.once("plays").join(owners, "profile_id").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(F.col("started_at") >= recent).alias("recent_plays"),
        F.max("started_at").alias("last_play"),
    )
    profiles = t.profiles.groupBy("user_id").agg(F.count(F.lit(1)).alias("profiles"))
    df = t.users.select("user_id", "status", "registered_at", "last_paid_at", "plan_id").join(
        pays, "user_id", "left"
    ).join(plays, "user_id", "left").join(profiles, "user_id", "left")
    never = 100000

    def days(c):
        return F.coalesce(whole_days(F.col(c), now).cast("double"), F.lit(float(never)))

    return df.select(
        "user_id", "status",
        days("last_paid_at").alias("days_since_paid"),
        days("last_success").alias("days_since_success"),
        days("last_attempt").alias("days_since_attempt"),
        days("last_play").alias("days_since_play"),
        F.coalesce(months_since(F.col("registered_at"), now), F.lit(0.0)).alias("tenure_months"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c)
          for c in ("payments", "successes", "failures", "plays", "recent_plays", "profiles")],
        F.coalesce(F.col("plan_id"), F.lit(0)).cast("double").alias("plan"),
    )


FEATURES = ("days_since_paid", "days_since_success", "days_since_attempt", "days_since_play", "tenure_months",
            "payments", "successes", "failures", "plays", "recent_plays", "profiles", "plan")


def churn_model(t: Tables, as_of: str = AS_OF, seed: int = 11) -> DataFrame:
    """Score held-out accounts (user_id mod 5 = 0) for being no longer active; train on the rest."""
    feats = churn_features(t, as_of).withColumn(
        "label",
        F.when(F.col("status").isin("INACTIVE", "SUSPENDED"), 1).when(F.col("status") == "ACTIVE", 0),
    ).where(F.col("label").isNotNull())
    train = feats.where(F.col("user_id") % 5 != 0).withColumn("label", F.col("label").cast("double"))
    test = feats.where(F.col("user_id") % 5 == 0)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, seed=seed),
    ])
    model = pipe.fit(train)
    scored = model.transform(test)
    return scored.select(
        "user_id", F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("score"),
    )
