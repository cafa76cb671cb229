"""Current directory accounts: the newest version of each account.

The merge is a grouped arg-max, so applying export rows all at once, in
batches or in any order gives the same table, and exact repeats or late
(older) rows can never replace a newer version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACCOUNT_COLUMNS = (
    "employeeid",
    "displayname",
    "samaccountname",
    "userprincipalname",
    "description",
    "accountdisabled",
    "lastlogon",
    "accountlastmodified",
    "ingest_date",
)

# Version order: greatest wins; NULL sorts lowest, text in binary order.
VERSION_ORDER = (
    "accountlastmodified",
    "ingest_date",
    "lastlogon",
    "employeeid",
    "displayname",
    "userprincipalname",
    "description",
    "accountdisabled",
)


def latest_accounts(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into `current` (None for an empty table) keyed by samaccountname."""
    rows = updates.select(*ACCOUNT_COLUMNS)
    if current is not None:
        rows = current.select(*ACCOUNT_COLUMNS).unionByName(rows)
    best = F.max_by(F.struct(*ACCOUNT_COLUMNS), F.struct(*VERSION_ORDER))
    return rows.groupBy("samaccountname").agg(best.alias("r")).select(
        *[F.col(f"r.{c}").alias(c) for c in ACCOUNT_COLUMNS]
    )
