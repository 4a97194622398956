"""Identity resolution across usernames and wallets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrsync.columns import ATTRIBUTES, USERNAME, WALLET
from attrsync.operators.components import connected_components
from attrsync.operators.joins import lookup
from attrsync.sources.scratch import materialize


def get_account_links(accounts: DataFrame) -> DataFrame:
    """Return distinct (username, wallet) pairs, excluding those where either is null."""
    return accounts.select(USERNAME, WALLET).dropna().distinct()


def find_attribute_conflicts(account_attributes: DataFrame) -> DataFrame:
    """Find wallets whose account rows conflict, with the number of ``accounts`` and the conflicting ``attributes``."""
    conflict_exprs = [
        F.when(
            (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1),
            name,
        )
        for name in ATTRIBUTES
    ]
    wallets = account_attributes.groupBy(WALLET).agg(
        F.count_distinct(USERNAME).alias("accounts"),
        F.concat_ws(",", *conflict_exprs).alias("attributes"),
    )
    return wallets.filter("attributes != ''")


def build_identity_clusters(accounts: DataFrame) -> DataFrame:
    """Cluster wallets connected by shared usernames, using each cluster's minimum wallet as its ID.

    Each username is represented by its minimum wallet (its anchor). Only usernames with multiple wallets produce
    edges, so connected components iterates over the few linked wallets instead of all accounts.
    """
    links = accounts.select(USERNAME, WALLET).dropna(subset=WALLET).distinct()
    anchors = links.groupBy(USERNAME).agg(F.min(WALLET).alias("anchor"))
    edges = materialize(lookup(links, anchors, [USERNAME]).select(WALLET, "anchor"))
    non_roots = connected_components(edges, WALLET, "anchor").toDF(WALLET, "cluster_id")
    components = non_roots.union(
        non_roots.selectExpr(f"cluster_id AS {WALLET}", "cluster_id").distinct()
    )

    # Count each username only at its anchor so that it is counted once per cluster.
    wallets = edges.groupBy(WALLET).agg(
        F.count_if(F.col(WALLET) == F.col("anchor")).alias("anchored")
    )
    members = materialize(lookup(wallets, components, [WALLET]))
    singletons = members.filter("cluster_id IS NULL")
    clustered = members.filter("cluster_id IS NOT NULL")
    sizes = clustered.groupBy("cluster_id").agg(
        F.count("*").alias("wallets"), F.sum("anchored").alias("usernames")
    )
    return (
        lookup(clustered, sizes, ["cluster_id"])
        .select(WALLET, "cluster_id", "wallets", "usernames")
        .union(
            singletons.selectExpr(
                WALLET,
                f"{WALLET} AS cluster_id",
                "1L AS wallets",
                "anchored AS usernames",
            )
        )
    )
