"""The stored gold report, kept current from the people that changed.

A rebuild joins everyone's records, though few change from day to day.  Here a
fingerprint per person, of all records that the report draws on, is compared with
that of the last refresh.  Only people with another one are joined anew; their old
rows are withdrawn, and all others stay as they are.  Whether a contract has run
out belongs to the fingerprint, as that changes a person's rows without any new
record.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlink.functions import rules
from rosterlink.functions.keys import normalize_key
from rosterlink.operators import reconcile
from rosterlink.sources.tables import register_table

# The columns that subscribers follow.
FEED_COLUMNS = (
    "emplid", "mission_area", "samaccountname", "EmpowHR_Status", "PIV_Status", "AD_Account_Status", "Overall_Status",
    "Review_Notes",
)
# What the report takes from each source, ingest times aside.
ROSTER_COLUMNS = ("Account_#", "Account_No", "Contract_Status", "Begin_Date", "Expire_Date", "Description")
CREDENTIAL_COLUMNS = ("Last_Name", "First_Name", "Org_Association_Category", "Current_Issuance_Status", "UPN", "mission_area")
ACCOUNT_COLUMNS = ("samaccountname", "description", "lastlogon", "accountlastmodified", "accountdisabled")


def _printed(source: str, df: DataFrame, columns: tuple[str, ...], *more) -> DataFrame:
    """(emplid, source, print): a hash of each row; NULLs count, wherever they stand."""
    values = [F.col(f"`{c}`") if c in df.columns else F.lit(None).cast("string") for c in columns]
    filled = [value.isNotNull() for value in values]
    return df.select("emplid", F.lit(source).alias("source"), F.xxhash64(F.lit(source), *values, *filled, *more).alias("print"))


def fingerprints(roster: DataFrame, credentials: DataFrame, directory: DataFrame, as_of) -> DataFrame:
    """(emplid, records, print) for everyone on the roster; those without an id are one person."""
    roster = reconcile.keyed_roster(roster)
    runs = F.coalesce(F.col("expire_on") >= rules.as_date(as_of), F.lit(False))
    rows = (
        _printed("roster", roster, ROSTER_COLUMNS, runs)
        .unionByName(_printed("credentials", reconcile.keyed_credentials(credentials).where("emplid IS NOT NULL"), CREDENTIAL_COLUMNS))
        .unionByName(_printed("directory", reconcile.valid_directory_keys(directory).where("emplid IS NOT NULL"), ACCOUNT_COLUMNS))
    )
    # A sum, so that the order of a person's records doesn't matter.
    people = rows.groupBy("emplid").agg(
        F.count("*").alias("records"), F.sum(F.col("print").cast("decimal(38,0)")).alias("print"),
        F.count_if(F.col("source") == "roster").alias("on_roster"),
    )
    return people.where("on_roster > 0").drop("on_roster")


def _of(df: DataFrame, raw_id: str | None, people: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of `people` (or of all others), by the key made from `raw_id`; NULL is a person, too."""
    key = F.col("emplid") if raw_id is None else normalize_key(F.col(raw_id))
    keyed = df.withColumn("_key", key)
    return keyed.join(people.select(F.col("emplid").alias("_changed")), F.col("_key").eqNullSafe(F.col("_changed")), how).drop("_key")


def _version(spark: SparkSession, table: str) -> str | None:
    """The folder of the version that the catalog's table shows."""
    if not spark.catalog.tableExists(table):
        return None
    location = spark.sql(f"DESCRIBE FORMATTED {table}").where("col_name = 'Location'").first()["data_type"]
    return location.rstrip("/").rsplit("/", 1)[0]


def refresh_gold(
    roster: DataFrame, credentials: DataFrame, directory: DataFrame, as_of, table: str, root: str
) -> DataFrame:
    """Bring the stored report `table` up to date with silver sources; returns what changed.

    The result has one row per combination of FEED_COLUMNS whose number of rows
    changed, and by how many (`change`).  It is also kept as `changes` beside the
    version's rows.  A version consists of its report, fingerprints and changes and
    counts only once the catalog points to it; so a refresh that stopped halfway is
    simply run again.  `root` is a folder for the versions.
    """
    spark = roster.sparkSession
    old, new = _version(spark, table), f"{root.rstrip('/')}/{uuid.uuid4().hex}"
    store = lambda df, name: (df.write.parquet(f"{new}/{name}"), spark.read.schema(df.schema).parquet(f"{new}/{name}"))[1]
    people = store(fingerprints(roster, credentials, directory, as_of), "people")
    if old is not None:
        before = spark.read.parquet(f"{old}/people").select(
            F.col("emplid").alias("_emplid"), F.col("records").alias("_records"), F.col("print").alias("_print"), F.lit(True).alias("_old")
        )
        both = people.withColumn("_new", F.lit(True)).join(before, F.col("emplid").eqNullSafe(F.col("_emplid")), "full")
        same = F.col("_new") & F.col("_old") & (F.col("records") == F.col("_records")) & (F.col("print") == F.col("_print"))
        changed = store(
            both.where(~F.coalesce(same, F.lit(False))).select(F.coalesce("emplid", "_emplid").alias("emplid")), "changed"
        )
        report = spark.read.parquet(f"{old}/report")
        kept, withdrawn = _of(report, None, changed, "left_anti"), _of(report, None, changed)
        roster, credentials, directory = (
            _of(roster, "ID", changed), _of(credentials, "Employee_ID", changed), _of(directory, "employeeid", changed)
        )
    # New rows are stored in their place; the others follow once the changes are known.
    added = store(reconcile.master_status(roster, credentials, directory, as_of), "report")
    counted = added.select(*FEED_COLUMNS, F.lit(1).alias("n"))
    if old is not None:
        counted = counted.unionByName(withdrawn.select(*FEED_COLUMNS, F.lit(-1).alias("n")))
    changes = store(counted.groupBy(*FEED_COLUMNS).agg(F.sum("n").alias("change")).where("change != 0"), "changes")
    if old is not None:
        kept.write.mode("append").parquet(f"{new}/report")
    register_table(spark, table, f"{new}/report")
    return changes
