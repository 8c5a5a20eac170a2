"""Referral networks: connected components and chain depth, computed with joins.

Both are iterative. For components every node hooks onto its smallest neighbour, hooks are
followed to their ends, and only edges between different ends go into the next round. Depth
uses pointer doubling up the referrer chain: each round a user's pointer jumps to its pointer's
pointer and the hop counts add, so a chain of length L resolves in log2(L) rounds. Every round
is checkpointed to the cluster's checkpoint folder to cut the lineage.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.session import checkpoint_dir


def connected(edges: DataFrame) -> DataFrame:
    """(node, label): the smallest node that `edges` (a, b) connect a node to; nodes that are the smallest themselves have no row.

    The ends of a round's hooks have no smaller neighbour, so at most half of the nodes remain
    for the next round.
    """
    checkpoint_dir(edges.sparkSession)
    order = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    edges = edges.where("a <> b").select(*order).distinct().checkpoint()
    labels = edges.select(F.col("b").alias("node"), F.col("a").alias("label")).limit(0)
    while not edges.isEmpty():
        ends = _ends(edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("label")))
        labels = _relabeled(labels, "label", ends).unionByName(ends).checkpoint()
        edges = _relabeled(_relabeled(edges, "a", ends), "b", ends).where("a <> b").select(*order).distinct().checkpoint()
    return labels


def _relabeled(rows: DataFrame, name: str, labels: DataFrame) -> DataFrame:
    """`rows` with the label of each node in column `name`, where it has one."""
    found = labels.select(F.col("node").alias(name), F.col("label").alias("_label"))
    return rows.join(found, name, "left").withColumn(name, F.coalesce("_label", name)).select(rows.columns)


def _ends(hooks: DataFrame) -> DataFrame:
    """Follow each node's label, a smaller node, to the last one, in twice as long steps each time."""
    hooks = hooks.checkpoint()
    while not hooks.join(hooks.select(F.col("node").alias("label")), "label", "left_semi").isEmpty():
        hooks = _relabeled(hooks, "label", hooks).checkpoint()
    return hooks


def components(users: DataFrame) -> DataFrame:
    """(user_id, network_id): the smallest user id of each account's connected component.

    Accounts are connected through their known referrers.
    """
    ids = users.select(F.col("user_id").alias("referrer_id")).distinct()
    edges = users.where("referrer_id is not null").join(ids, "referrer_id", "left_semi")
    labels = connected(edges.select(F.col("user_id").alias("a"), F.col("referrer_id").alias("b")))
    return _relabeled(ids.select(F.col("referrer_id").alias("user_id"), F.col("referrer_id").alias("network_id")), "network_id", labels)


def chain_depths(users: DataFrame) -> DataFrame:
    """(user_id, depth): referral hops up to an account without a known referrer; NULL when the chain loops."""
    checkpoint_dir(users.sparkSession)
    ids = users.select(F.col("user_id").alias("referrer_id")).distinct()
    parent = users.select("user_id", "referrer_id").join(
        ids.withColumn("_known", F.lit(True)), "referrer_id", "left"
    ).select("user_id", F.when(F.col("_known"), F.col("referrer_id")).alias("anc"))
    state = parent.select("user_id", "anc", F.when(F.col("anc").isNull(), 0).otherwise(1).alias("d")).checkpoint()
    pending = state.where(F.col("anc").isNotNull()).count()
    rounds = math.ceil(math.log2(pending + 1)) + 1 if pending else 0
    for _ in range(rounds):
        if pending == 0:
            break
        up = state.select(F.col("user_id").alias("anc"), F.col("anc").alias("anc2"), F.col("d").alias("d2"))
        state = state.join(up, "anc", "left").select(
            "user_id",
            F.when(F.col("anc").isNull(), None).otherwise(F.col("anc2")).alias("anc"),
            (F.col("d") + F.coalesce(F.col("d2"), F.lit(0))).alias("d"),
        ).checkpoint()
        pending = state.where(F.col("anc").isNotNull()).count()
    return state.select("user_id", F.when(F.col("anc").isNull(), F.col("d")).cast("int").alias("depth"))


def referral_networks(users: DataFrame) -> DataFrame:
    """Per account: its network (smallest member id), the network's size and its chain depth."""
    comp = components(users)
    sizes = comp.groupBy("network_id").agg(F.count(F.lit(1)).alias("network_size"))
    return comp.join(sizes, "network_id").join(chain_depths(users), "user_id").select(
        "user_id", "network_id", "network_size", "depth"
    )
