"""Connected components, and the account links of people that use them.

Components are found with alternating star steps: every node's larger neighbours are linked to its smallest
neighbour, then its smaller neighbours and itself are. Long chains shrink by a constant factor each round, so the
number of rounds grows with the logarithm of a chain's length. Each round is checkpointed to the shared folder, so a
lost executor costs at most one round, and nothing but two numbers reaches the driver.

In the account graph, nodes are roster ids; a node belongs to *keys* (a provider account, or a roster login), and
nodes sharing a key are linked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.functions import columns as X
from fieldtally.session import ensure_checkpoint_dir


def link_keys(roster: DataFrame, identities: DataFrame) -> DataFrame:
    """``node, key`` memberships: provider accounts and roster logins, compared without case or spaces."""
    accounts = identities.where(F.col("user_id").isNotNull() & F.col("provider").isNotNull() & F.col("provider_uid").isNotNull()).select(
        F.col("user_id").alias("node"),
        F.concat(F.lit("account\u0001"), F.col("provider"), F.lit("\u0001"), X.login_key("provider_uid")).alias("key"),
    )
    logins = roster.where(F.col("id").isNotNull() & F.col("login").isNotNull()).select(
        F.col("id").alias("node"), F.concat(F.lit("login\u0001"), X.login_key("login")).alias("key")
    )
    return accounts.unionByName(logins).distinct()


def graph_nodes(roster: DataFrame, identities: DataFrame) -> DataFrame:
    return (
        roster.select(F.col("id").alias("node"))
        .unionByName(identities.select(F.col("user_id").alias("node")))
        .where(F.col("node").isNotNull())
        .distinct()
    )


def connected(links: DataFrame) -> DataFrame:
    """``node, label`` for every node of the undirected ``links`` (a, b): label is the smallest node reachable.

    Nodes that occur in no link, or only in links to themselves or to null, are not returned.
    """
    ensure_checkpoint_dir(links.sparkSession)
    low, high = F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
    links = links.where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
    links = links.select(low, high).distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select("high", "low")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        upper = links.join(least, links["low"] == least["node"]).select("least", "high").toDF("low", "high").distinct()
        root = upper.groupBy("high").agg(F.min("low").alias("root"))
        lower = upper.join(root, "high").where(F.col("low") != F.col("root")).select(F.col("root"), F.col("low"))
        links = root.select("root", "high").union(lower).toDF("low", "high").distinct().checkpoint()
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select("low").distinct().select(F.col("low").alias("node"), F.col("low").alias("label"))
    return links.select(F.col("high").alias("node"), F.col("low").alias("label")).union(roots)


def components(nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    """``node_id, component_id, size``: component_id is the smallest node id (binary order) in the component."""
    first = memberships.groupBy("key").agg(F.min("node").alias("first"))
    links = memberships.join(first, "key").select(F.col("node").alias("a"), F.col("first").alias("b"))
    labels = nodes.join(connected(links), "node", "left").select("node", F.coalesce("label", "node").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("node_id"), F.col("label").alias("component_id"), F.col("size").cast("long")
    )
