"""Connected components of a graph too large for one machine, and player accounts that share devices."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollwise.session import checkpoint_dir


def _stored(rows: DataFrame) -> DataFrame:
    """Checkpointed ``rows`` with their true size.

    A checkpoint keeps the size that Spark expects of its rows, and for a join this is the product of both sides. Step
    by step that number would double its digits, until it fills the memory that plans are made in. Persisted rows
    have been measured.
    """
    measured = rows.persist(StorageLevel.DISK_ONLY)
    stored = measured.select("*").checkpoint()
    measured.unpersist()
    return stored


def _least(edges: DataFrame) -> DataFrame:
    """The smallest neighbour of each node.

    It is stored before it's joined: only a join of two stored sides lets Spark split a node with very many edges.
    """
    return edges.groupBy("a").agg(F.min("b").alias("m")).checkpoint()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (longs a and b) can reach, as node and label.

    Two steps alternate until nothing changes: every node hands its larger neighbours, then its
    smaller ones, over to the smallest of them. Components become stars around their smallest
    node in a number of steps that grows with the logarithm of their size.
    """
    checkpoint_dir(edges.sparkSession)
    edges = _stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = _least(both).select("a", F.least("a", "m").alias("m"))
        larger = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct().checkpoint())
        least = _least(larger)
        smaller = larger.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = _stored(smaller.unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
            return nodes.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct())
        before = now


def linked_accounts(logins: DataFrame) -> DataFrame:
    """Players in groups that any chain of shared devices connects, and the account each group began with.

    Every player of a device is linked to its lowest one, so a device adds one link for each player.
    A group's first account is that of its earliest login, on any device or none; the lowest id on ties.
    """
    checkpoint_dir(logins.sparkSession)
    players = logins.groupBy("gp_id").agg(F.min("logged_in_at").alias("first_login"))
    used = logins.where("device_id != ''").select("gp_id", "device_id").distinct().checkpoint()
    lowest = used.groupBy("device_id").agg(F.min("gp_id").alias("b")).checkpoint()
    links = used.join(lowest, "device_id").select(F.col("gp_id").alias("a"), "b")
    grouped = (players.join(connected_components(links), F.col("gp_id") == F.col("node"), "left")
               .select("gp_id", "first_login", F.coalesce("label", "gp_id").alias("group_id")).checkpoint())
    groups = grouped.groupBy("group_id").agg(F.count("*").alias("accounts"),
                                             F.min(F.struct("first_login", "gp_id")).alias("first")).checkpoint()
    return grouped.join(groups, "group_id").select("gp_id", "group_id", "accounts",
                                                   (F.col("gp_id") == F.col("first.gp_id")).alias("is_first_account"))
