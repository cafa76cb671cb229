"""Silver to gold: reconcile the roster against credentials and directory accounts.

Shape of the plan: the roster, credentials and directory are each keyed
once by the normalized 32-bit id and joined with two LEFT equi-joins on it.
The duplicate count is a partial aggregation (map-side combine) joined
back null-safely instead of a window, so a hot id is split by adaptive skew
handling rather than landing in a single window task; the two LEFT joins salt
hot and missing ids (see `rosterlink.operators.skew`).  No broadcast is
forced: all three inputs grow with the data, and AQE converts a join to a
broadcast only when its measured size is small.

The report grain is roster row x matching credential x matching account:
a roster row with c and d matches yields max(1, c) * max(1, d) rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlink.functions import rules
from rosterlink.functions.keys import normalize_key
from rosterlink.operators.skew import HOT_ROWS, skew_safe_left_join

# Raw directory ids that mark service accounts and can never be matched.
UNUSABLE_DIRECTORY_IDS = ("", "0.0")

# Gold report columns, in order.
GOLD_COLUMNS = (
    "emplid",
    "Last_Name",
    "First_Name",
    "Account_#",
    "Org_Association_Category",
    "mission_area",
    "empowhr_description",
    "Begin_Date",
    "Expire_Date",
    "ad_last_logon",
    "ad_last_modified",
    "EmpowHR_Status",
    "PIV_Status",
    "AD_Account_Status",
    "Overall_Status",
    "Review_Notes",
    "Contract_Status",
    "Current_Issuance_Status",
    "ad_description",
    "UPN",
    "samaccountname",
    "missing_usaccess",
    "missing_ad",
    "is_duplicate_emplid",
    "empowhr_duplicate_count",
    "empowhr_ingest_date",
    "usaccess_ingest_date",
    "ad_ingest_date",
)


def _col_or_null(df: DataFrame, name: str, dtype: str = "string"):
    if name in df.columns:
        return F.col(f"`{name}`")
    return F.lit(None).cast(dtype)


def valid_directory_keys(directory: DataFrame) -> DataFrame:
    """Directory rows whose raw id is usable, with the normalized key attached.

    The test is on the raw text, so it is a plain predicate the Parquet scan
    can evaluate; ' 0.0', '0' and 'n/a' pass (the last gets a NULL key).
    """
    raw = F.col("employeeid")
    return directory.where(
        raw.isNotNull() & ~raw.isin(*UNUSABLE_DIRECTORY_IDS)
    ).withColumn("emplid", normalize_key(raw))


def keyed_directory(directory: DataFrame) -> DataFrame:
    return valid_directory_keys(directory).withColumn(
        "AD_Account_Status", rules.account_status(F.col("accountdisabled"))
    )


def keyed_roster(silver_roster: DataFrame) -> DataFrame:
    """Roster rows with the key and the parsed expiry."""
    return silver_roster.withColumn("emplid", normalize_key(F.col("ID"))).withColumn(
        "expire_on", rules.parse_expiry(F.col("Expire_Date"))
    )


def roster_status(silver_roster: DataFrame, as_of) -> DataFrame:
    """Keyed roster rows with the contract status for as_of."""
    return keyed_roster(silver_roster).withColumn(
        "EmpowHR_Status",
        rules.contract_status(F.col("Contract_Status"), F.col("expire_on"), as_of),
    )


def roster_duplicates(keyed: DataFrame) -> DataFrame:
    """Rows per key, all NULL keys forming one group (partially aggregated)."""
    return (
        keyed.groupBy("emplid")
        .agg(F.count(F.lit(1)).alias("roster_rows"))
        .withColumn("is_duplicate_emplid", (F.col("roster_rows") > 1).cast("int"))
    )


def keyed_credentials(silver_credentials: DataFrame) -> DataFrame:
    return silver_credentials.withColumn(
        "emplid", normalize_key(F.col("Employee_ID"))
    ).withColumn("PIV_Status", rules.credential_status(F.col("Current_Issuance_Status")))


def matched_records(
    silver_roster: DataFrame, silver_credentials: DataFrame, directory: DataFrame, hot_rows: int = HOT_ROWS
) -> DataFrame:
    """One row per roster row x credential match x account match, before any date's rules.

    Both LEFT joins salt right-side keys of more than `hot_rows` rows
    (placeholder ids shared by many accounts) and roster rows without an id.
    """
    roster = keyed_roster(silver_roster)
    counts = roster_duplicates(roster).select(
        F.col("emplid").alias("dup_emplid"),
        F.col("roster_rows").alias("empowhr_duplicate_count"),
        "is_duplicate_emplid",
    )
    roster = roster.join(
        counts, roster["emplid"].eqNullSafe(counts["dup_emplid"]), "inner"
    ).select(
        "emplid",
        (
            _col_or_null(roster, "Account_#")
            if "Account_#" in roster.columns
            else _col_or_null(roster, "Account_No")
        ).alias("Account_#"),
        "Contract_Status",
        _col_or_null(roster, "Begin_Date", "date").alias("Begin_Date"),
        "expire_on",
        _col_or_null(roster, "Description").alias("empowhr_description"),
        "empowhr_duplicate_count",
        "is_duplicate_emplid",
        F.col("ingest_date").alias("empowhr_ingest_date"),
    )

    creds = keyed_credentials(silver_credentials).where(F.col("emplid").isNotNull())
    creds = creds.select(
        F.col("emplid").alias("u_emplid"),
        _col_or_null(creds, "Last_Name").alias("Last_Name"),
        _col_or_null(creds, "First_Name").alias("First_Name"),
        _col_or_null(creds, "Org_Association_Category").alias("Org_Association_Category"),
        _col_or_null(creds, "Current_Issuance_Status").alias("Current_Issuance_Status"),
        "PIV_Status",
        _col_or_null(creds, "UPN").alias("UPN"),
        "mission_area",
        F.col("ingest_date").alias("usaccess_ingest_date"),
    )

    accounts = keyed_directory(directory).where(F.col("emplid").isNotNull()).select(
        F.col("emplid").alias("a_emplid"),
        "samaccountname",
        F.col("description").alias("ad_description"),
        F.col("lastlogon").alias("ad_last_logon"),
        F.col("accountlastmodified").alias("ad_last_modified"),
        "AD_Account_Status",
        F.col("ingest_date").alias("ad_ingest_date"),
    )

    joined = skew_safe_left_join(roster, creds, "emplid", "u_emplid", hot_rows)
    joined = skew_safe_left_join(joined, accounts, "emplid", "a_emplid", hot_rows)
    return joined.withColumns(
        {
            "missing_usaccess": F.col("u_emplid").isNull().cast("int"),
            "missing_ad": F.col("a_emplid").isNull().cast("int"),
        }
    )


def _rule_inputs(as_of) -> tuple:
    return (
        rules.contract_status(F.col("Contract_Status"), F.col("expire_on"), as_of),
        F.col("PIV_Status"),
        F.col("AD_Account_Status"),
        F.col("ad_description"),
        F.col("missing_usaccess"),
        F.col("missing_ad"),
    )


def overall_status(as_of):
    """Overall status of `matched_records` rows on a date."""
    return rules.overall_status(*_rule_inputs(as_of))


def master_status(
    silver_roster: DataFrame, silver_credentials: DataFrame, directory: DataFrame, as_of, hot_rows: int = HOT_ROWS
) -> DataFrame:
    """The gold report: `matched_records` with statuses and reviewer notes for as_of."""
    matched = matched_records(silver_roster, silver_credentials, directory, hot_rows)
    note = rules.review_note(
        *_rule_inputs(as_of), F.col("expire_on"), F.col("is_duplicate_emplid"), F.col("empowhr_duplicate_count"), as_of
    )
    classified = matched.withColumns(
        {
            "EmpowHR_Status": _rule_inputs(as_of)[0],
            "Overall_Status": overall_status(as_of),
            "Review_Notes": note,
            "Expire_Date": F.col("expire_on"),
        }
    )
    return classified.select(*[F.col(f"`{c}`") for c in GOLD_COLUMNS])
