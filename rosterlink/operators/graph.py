"""Linking identifiers into connected groups (one person or shared identity).

Nodes are prefixed identifiers ('emp:', 'upn:', 'sam:'); a credential row
links its id and UPN, a directory row its id, principal name and account.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlink.functions.keys import normalize_key
from rosterlink.operators import reconcile
from rosterlink.operators.components import connected_components


def _node(prefix: str, value) -> F.Column:
    return F.when(value.isNotNull(), F.concat(F.lit(prefix), value))


def _emp(column: str) -> F.Column:
    return _node("emp:", normalize_key(F.col(column)).cast("string"))


def identity_edges(silver_roster: DataFrame, silver_credentials: DataFrame, directory: DataFrame):
    """(nodes, edges): every identifier node, and undirected links between them."""
    cred_upn = F.col("UPN") if "UPN" in silver_credentials.columns else F.lit(None).cast("string")
    creds = silver_credentials.select(
        _emp("Employee_ID").alias("a"),
        _node("upn:", F.lower(F.trim(cred_upn))).alias("b"),
    )
    accounts = reconcile.valid_directory_keys(directory).select(
        _node("emp:", F.col("emplid").cast("string")).alias("e"),
        _node("upn:", F.lower(F.trim(F.col("userprincipalname")))).alias("u"),
        _node("sam:", F.lower(F.col("samaccountname"))).alias("s"),
    )
    pairs = [
        creds.select("a", "b"),
        accounts.select(F.col("e").alias("a"), F.col("u").alias("b")),
        accounts.select(F.col("e").alias("a"), F.col("s").alias("b")),
        accounts.select(F.col("u").alias("a"), F.col("s").alias("b")),
    ]
    edges = (
        reduce(lambda x, y: x.unionByName(y), pairs)
        .where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
    roster_nodes = silver_roster.select(_emp("ID").alias("node"))
    nodes = (
        reduce(
            lambda x, y: x.unionByName(y),
            [
                roster_nodes,
                creds.select(F.col("a").alias("node")),
                creds.select(F.col("b").alias("node")),
                accounts.select(F.col("e").alias("node")),
                accounts.select(F.col("u").alias("node")),
                accounts.select(F.col("s").alias("node")),
            ],
        )
        .where(F.col("node").isNotNull())
        .distinct()
    )
    return nodes, edges


def person_components(silver_roster: DataFrame, silver_credentials: DataFrame, directory: DataFrame) -> DataFrame:
    nodes, edges = identity_edges(silver_roster, silver_credentials, directory)
    return connected_components(nodes, edges)
