"""Access reports over a grants table: the role-by-object privilege matrix and an access audit.

Nothing is enforced here; the jobs report what a role design allows. The audit joins each
logged access to the user's roles and those roles' grants, so its cost follows the log, and
the grants (a short policy table) are broadcast when Spark sees them to be small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ACTIONS = ("SELECT", "INSERT", "UPDATE", "DELETE")

# The service's staff roles: administrators (everything), analysts (read everything),
# support (accounts and payments) and content managers (the catalog).
ALL_OBJECTS = ("plans", "categories", "genres", "content", "content_genres", "users", "profiles", "plays",
               "ratings", "favorites", "payments", "account_requests")
ROLE_GRANTS = {
    "admin": {obj: ACTIONS for obj in ALL_OBJECTS},
    "analyst": {obj: ("SELECT",) for obj in ALL_OBJECTS},
    "support": {"users": ("SELECT",), "profiles": ("SELECT",), "plans": ("SELECT",),
                "payments": ("SELECT", "INSERT", "UPDATE")},
    "content": {"content": ACTIONS, "content_genres": ACTIONS, "categories": ("SELECT",), "genres": ("SELECT",)},
}


def default_grants(spark: SparkSession) -> DataFrame:
    """The role design above as a (role, object, privilege) table."""
    rows = [(role, obj, p) for role, objs in ROLE_GRANTS.items() for obj, privs in objs.items() for p in privs]
    return spark.createDataFrame(rows, "role string, object string, privilege string")


def privilege_matrix(
    grants: DataFrame, roles: list[str] | None = None, objects: list[str] | None = None,
    log: DataFrame | None = None, memberships: DataFrame | None = None,
) -> DataFrame:
    """Per (role, object): whether select, insert, update and delete are granted.

    With an access log and memberships, `logged_accesses` counts the logged accesses of the
    object by the role's members, which shows grants that are used and grants that are not.
    """
    g = grants
    if roles is not None:
        g = g.where(F.col("role").isin(roles))
    if objects is not None:
        g = g.where(F.col("object").isin(objects))
    matrix = g.groupBy("role", "object").agg(
        *[F.max(F.col("privilege") == a).alias(f"can_{a.lower()}") for a in ACTIONS]
    )
    if log is None or memberships is None:
        return matrix
    usage = log.select("user_id", "object").join(memberships.select("user_id", "role"), "user_id").groupBy(
        "role", "object"
    ).agg(F.count(F.lit(1)).alias("logged_accesses"))
    return matrix.join(usage, ["role", "object"], "left").fillna(0, ["logged_accesses"])


def audit_access(log: DataFrame, memberships: DataFrame, grants: DataFrame) -> DataFrame:
    """Each logged (log_id, user_id, object, action) marked allowed when any of the user's roles grants it."""
    via_roles = log.select("log_id", "user_id", "object", "action").join(memberships.select("user_id", "role"), "user_id")
    allowed = via_roles.join(
        grants.select("role", "object", F.col("privilege").alias("action")), ["role", "object", "action"], "left_semi"
    ).select("log_id").distinct().withColumn("allowed", F.lit(True))
    return log.join(allowed, "log_id", "left").withColumn("allowed", F.coalesce("allowed", F.lit(False)))
