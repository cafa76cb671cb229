"""Reports over the silver tables and the gold reconciliation.

All of these are declarative DataFrame plans: filters and projections run
before the shuffles, aggregations are partial (map-side combined) and
lookups against another source are semi/anti/equi joins on the shared
32-bit key, never pairings within a group.  Sets collected per key are
bounded by what the report itself returns (statuses, areas, accounts).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlink.functions import rules
from rosterlink.functions.keys import key_class, key_text, normalize_key
from rosterlink.operators import reconcile
from rosterlink.operators.cleanse import feed_area


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def _sorted_set(col: Column) -> Column:
    return F.array_sort(F.collect_set(col))


# --- keys -----------------------------------------------------------------


def raw_keys(roster: DataFrame, feeds: dict[str, DataFrame], directory: DataFrame) -> DataFrame:
    """(source, raw_key) for every row of every source.

    The roster and directory ids are taken as stored; each feed's id is
    written as text the way the silver credential table writes it.
    """
    parts = [roster.select(F.lit("roster").alias("source"), F.col("ID").cast("string").alias("raw_key"))]
    for name, df in feeds.items():
        dtype = df.schema["Employee_ID"].dataType
        parts.append(
            df.select(
                F.lit(feed_area(name)).alias("source"),
                F.trim(key_text(F.col("Employee_ID"), dtype)).alias("raw_key"),
            )
        )
    parts.append(directory.select(F.lit("directory").alias("source"), F.col("employeeid").alias("raw_key")))
    return reduce(lambda a, b: a.unionByName(b), parts)


def normalize_key_report(keys: DataFrame) -> DataFrame:
    return keys.select("source", "raw_key").distinct().withColumn("emplid", normalize_key(F.col("raw_key")))


def key_quality_report(keys: DataFrame) -> DataFrame:
    return (
        keys.withColumn("key_class", key_class(F.col("raw_key")))
        .groupBy("source", "key_class")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.col("raw_key")).alias("distinct_keys"),
        )
    )


# --- per-source status views ------------------------------------------------


def contract_status_view(silver_roster: DataFrame, as_of) -> DataFrame:
    return reconcile.roster_status(silver_roster, as_of).select(
        F.col("ID").cast("string").alias("ID"),
        "Contract_Status",
        F.col("Expire_Date").cast("string").alias("Expire_Date"),
        "expire_on",
        "EmpowHR_Status",
    )


def credential_status_view(silver_credentials: DataFrame) -> DataFrame:
    return silver_credentials.select(
        "mission_area",
        "Employee_ID",
        "Current_Issuance_Status",
        rules.credential_status(F.col("Current_Issuance_Status")).alias("PIV_Status"),
    )


def account_status_view(directory: DataFrame) -> DataFrame:
    return reconcile.keyed_directory(directory).select(
        "employeeid", "samaccountname", "accountdisabled", "AD_Account_Status"
    )


def roster_duplicates(silver_roster: DataFrame) -> DataFrame:
    keyed = silver_roster.withColumn("emplid", normalize_key(F.col("ID")))
    return reconcile.roster_duplicates(keyed)


# --- validation ---------------------------------------------------------------


def roster_validation(silver_roster: DataFrame, as_of) -> DataFrame:
    """Roster rows that cannot be reconciled, with the first failing reason."""
    rows = contract_status_view(silver_roster, as_of)
    idc, status, expire = F.col("ID"), F.col("Contract_Status"), F.col("Expire_Date")
    reason = (
        F.when(idc.isNull() | (idc == ""), "missing_id")
        .when(normalize_key(idc).isNull(), "bad_id")
        .when(status.isNull() | ~status.isin("A", "I", "T"), "bad_status")
        .when(expire.isNotNull() & (expire != "") & F.col("expire_on").isNull(), "bad_expiry")
        .when(expire.isNull() | (expire == ""), "missing_expiry")
    )
    return (
        rows.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("ID", "Contract_Status", "Expire_Date", "reason")
    )


def credential_validation(silver_credentials: DataFrame) -> DataFrame:
    """Credential rows that cannot be matched or classified, with the first failing reason."""
    eid = F.col("Employee_ID")
    upn = F.col("UPN") if "UPN" in silver_credentials.columns else F.lit(None).cast("string")
    reason = (
        F.when(eid.isNull() | (eid == ""), "missing_id")
        .when(normalize_key(eid).isNull(), "bad_id")
        .when(rules.credential_status(F.col("Current_Issuance_Status")) == "Unknown", "unknown_issuance")
        .when(upn.isNull() | (upn == ""), "missing_upn")
    )
    return (
        silver_credentials.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("mission_area", "Employee_ID", "Current_Issuance_Status", "reason")
    )


# --- roster and credential reports ----------------------------------------------


def expirations_by_month(silver_roster: DataFrame, as_of) -> DataFrame:
    return (
        contract_status_view(silver_roster, as_of)
        .where(F.col("expire_on").isNotNull())
        .groupBy(F.trunc("expire_on", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("contracts"),
            F.count(F.when(F.col("EmpowHR_Status") == "Active", 1)).alias("active"),
        )
    )


def expired_cards_active(silver_credentials: DataFrame, as_of) -> DataFrame:
    if "Card_Expiry" not in silver_credentials.columns:
        return silver_credentials.sparkSession.createDataFrame(
            [],
            "mission_area string, Employee_ID string, emplid int, "
            "Current_Issuance_Status string, Card_Expiry date, days_over int",
        )
    day = rules.as_date(as_of)
    return silver_credentials.where(
        (rules.credential_status(F.col("Current_Issuance_Status")) == "Active")
        & F.col("Card_Expiry").isNotNull()
        & (F.col("Card_Expiry") < day)
    ).select(
        "mission_area",
        "Employee_ID",
        normalize_key(F.col("Employee_ID")).alias("emplid"),
        "Current_Issuance_Status",
        "Card_Expiry",
        F.datediff(day, F.col("Card_Expiry")).alias("days_over"),
    )


def issuance_status_profile(silver_credentials: DataFrame) -> DataFrame:
    return silver_credentials.groupBy("mission_area", "Current_Issuance_Status").agg(
        F.count(F.lit(1)).alias("rows")
    ).withColumn("PIV_Status", rules.credential_status(F.col("Current_Issuance_Status"))).select(
        "mission_area", "Current_Issuance_Status", "PIV_Status", "rows"
    )


def _distinct_keys(df: DataFrame, name: str) -> DataFrame:
    return df.where(F.col("emplid").isNotNull()).select(F.col("emplid").alias(name)).distinct()


def mission_area_match_rates(
    silver_credentials: DataFrame, silver_roster: DataFrame, directory: DataFrame
) -> DataFrame:
    # Counted first, so that neither a frequent id nor rows without one weigh on the joins.
    creds = reconcile.keyed_credentials(silver_credentials).groupBy("mission_area", "emplid").agg(F.count("*").alias("n"))
    roster_keys = _distinct_keys(silver_roster.withColumn("emplid", normalize_key(F.col("ID"))), "r_emplid")
    dir_keys = _distinct_keys(reconcile.valid_directory_keys(directory), "d_emplid")
    flagged = creds.join(roster_keys, F.col("emplid") == F.col("r_emplid"), "left").join(
        dir_keys, F.col("emplid") == F.col("d_emplid"), "left"
    )
    total_where = lambda found: F.coalesce(F.sum(F.when(found, F.col("n"))), F.lit(0))
    return (
        flagged.groupBy("mission_area")
        .agg(
            F.sum("n").alias("credentials"),
            total_where(F.col("r_emplid").isNotNull()).alias("on_roster"),
            total_where(F.col("d_emplid").isNotNull()).alias("with_account"),
        )
        .withColumns(
            {
                "roster_share": F.col("on_roster") / F.col("credentials"),
                "account_share": F.col("with_account") / F.col("credentials"),
            }
        )
    )


def multi_area_credentials(silver_credentials: DataFrame) -> DataFrame:
    return (
        reconcile.keyed_credentials(silver_credentials)
        .where(F.col("emplid").isNotNull())
        .groupBy("emplid")
        .agg(_sorted_set(F.col("mission_area")).alias("areas"), F.count(F.lit(1)).alias("rows"))
        .where(F.size("areas") >= 2)
    )


def orphan_credentials(silver_credentials: DataFrame, silver_roster: DataFrame) -> DataFrame:
    creds = reconcile.keyed_credentials(silver_credentials)
    roster_keys = _distinct_keys(silver_roster.withColumn("emplid", normalize_key(F.col("ID"))), "emplid")
    return creds.join(roster_keys, "emplid", "left_anti").select(
        "mission_area", "Employee_ID", "emplid", "Last_Name", "First_Name", "PIV_Status"
    )


def orphan_directory_accounts(directory: DataFrame, silver_roster: DataFrame) -> DataFrame:
    accounts = reconcile.keyed_directory(directory)
    roster_keys = _distinct_keys(silver_roster.withColumn("emplid", normalize_key(F.col("ID"))), "emplid")
    return accounts.join(roster_keys, "emplid", "left_anti").select(
        "employeeid", "emplid", "samaccountname", "AD_Account_Status", "lastlogon"
    )


def access_without_contract(directory: DataFrame, silver_roster: DataFrame, as_of) -> DataFrame:
    """Enabled accounts of people none of whose roster contracts is active."""
    people = (
        reconcile.roster_status(silver_roster, as_of)
        .where(F.col("emplid").isNotNull())
        .groupBy("emplid")
        .agg(F.max((F.col("EmpowHR_Status") == "Active").cast("int")).alias("any_active"))
        .where(F.col("any_active") == 0)
        .select("emplid")
    )
    accounts = reconcile.keyed_directory(directory).where(F.col("AD_Account_Status") == "Active")
    return accounts.join(people, "emplid", "inner").select(
        "emplid", "samaccountname", "description", "lastlogon"
    )


def upn_mismatch(silver_credentials: DataFrame, directory: DataFrame) -> DataFrame:
    creds = reconcile.keyed_credentials(silver_credentials)
    if "UPN" not in creds.columns:
        creds = creds.withColumn("UPN", F.lit(None).cast("string"))
    creds = creds.where(F.col("emplid").isNotNull() & F.col("UPN").isNotNull()).select(
        "emplid", "mission_area", "UPN"
    )
    accounts = (
        reconcile.valid_directory_keys(directory)
        .where(F.col("emplid").isNotNull() & F.col("userprincipalname").isNotNull())
        .select(F.col("emplid").alias("d_emplid"), "samaccountname", "userprincipalname")
    )
    pairs = creds.join(accounts, F.col("emplid") == F.col("d_emplid"), "inner")
    return pairs.where(
        F.lower(F.trim(F.col("UPN"))) != F.lower(F.trim(F.col("userprincipalname")))
    ).select("emplid", "mission_area", "UPN", "samaccountname", "userprincipalname")


def name_match_candidates(silver_credentials: DataFrame, directory: DataFrame) -> DataFrame:
    """Credential holders with no account by id, paired with accounts of the same name."""
    creds = reconcile.keyed_credentials(silver_credentials)
    dir_keys = _distinct_keys(reconcile.valid_directory_keys(directory), "emplid")
    unmatched = creds.join(dir_keys, "emplid", "left_anti").withColumn(
        "name",
        F.lower(F.concat(F.trim(F.col("Last_Name")), F.lit(", "), F.trim(F.col("First_Name")))),
    ).where(F.col("name").isNotNull())
    accounts = directory.select(
        F.lower(F.trim(F.col("displayname"))).alias("d_name"), "samaccountname", "employeeid"
    ).where(F.col("d_name").isNotNull())
    return unmatched.join(accounts, F.col("name") == F.col("d_name"), "inner").select(
        "mission_area", "Employee_ID", "Last_Name", "First_Name", "samaccountname", "employeeid"
    )


# --- directory reports -----------------------------------------------------------


def duplicate_directory_accounts(directory: DataFrame) -> DataFrame:
    keyed = reconcile.valid_directory_keys(directory).where(F.col("emplid").isNotNull())
    rows = keyed.groupBy("emplid").agg(F.count(F.lit(1)).alias("rows"))
    # Deduplicate (id, account) pairs first so each set holds distinct names only.
    accounts = (
        keyed.select("emplid", "samaccountname")
        .where(F.col("samaccountname").isNotNull())
        .distinct()
        .groupBy("emplid")
        .agg(F.array_sort(F.collect_list("samaccountname")).alias("accounts"))
        .where(F.size("accounts") >= 2)
    )
    return accounts.join(rows, "emplid").select("emplid", "accounts", "rows")


def leave_marker_gaps(directory: DataFrame) -> DataFrame:
    desc = F.col("description")
    low = F.lower(desc)
    gap = (low.contains("lwop") | low.contains("coming back")) & ~desc.contains("LWOP") & ~desc.contains(
        "coming back"
    )
    return (
        reconcile.valid_directory_keys(directory)
        .where(desc.isNotNull() & gap)
        .groupBy("description")
        .agg(F.count(F.lit(1)).alias("accounts"))
    )


def heavy_hitter_keys(directory: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent raw ids; the total comes from a scalar subquery, not a join."""
    total = directory.select(F.count(F.lit(1))).scalar()
    top = (
        directory.where(F.col("employeeid").isNotNull())
        .groupBy("employeeid")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.col("rows").desc(), F.col("employeeid").asc())
        .limit(k)
    )
    from pyspark.sql import Window

    return top.select(
        "employeeid",
        "rows",
        (F.col("rows") / total).alias("share"),
        F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("employeeid").asc())).alias("rank"),
    )


def logon_age_quantiles(directory: DataFrame, as_of, accuracy: int = 10_000) -> DataFrame:
    day = rules.as_date(as_of)
    ages = reconcile.keyed_directory(directory).where(
        F.col("lastlogon").isNotNull() & (utc_date(F.col("lastlogon")) >= F.lit("2000-01-01").cast("date"))
    ).withColumn("age", F.datediff(day, utc_date(F.col("lastlogon"))))
    q = F.percentile_approx("age", [0.5, 0.9, 0.99], accuracy)
    return (
        ages.groupBy("AD_Account_Status")
        .agg(F.count(F.lit(1)).alias("accounts"), q.alias("q"))
        .select(
            "AD_Account_Status",
            "accounts",
            F.col("q")[0].cast("double").alias("q50"),
            F.col("q")[1].cast("double").alias("q90"),
            F.col("q")[2].cast("double").alias("q99"),
        )
    )


# log2 of HyperLogLog buckets: about 0.8% relative standard error.
SKETCH_LG_K = 14

_SKETCHABLE = {"int", "bigint", "string", "binary"}


def distinct_estimate(col: Column, dtype: str, lg_k: int = SKETCH_LG_K) -> Column:
    """Mergeable HyperLogLog estimate of distinct non-NULL values (DataSketches).

    Small cardinalities are counted exactly by the sketch's list mode; other
    types are hashed through their text form, which is lossless.
    """
    value = col if dtype in _SKETCHABLE else col.cast("string")
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).cast("double")


def approx_distinct_people(silver_credentials: DataFrame) -> DataFrame:
    return (
        reconcile.keyed_credentials(silver_credentials)
        .where(F.col("emplid").isNotNull())
        .groupBy("mission_area")
        .agg(distinct_estimate(F.col("emplid"), "int").alias("people_estimate"))
    )


def column_profile(frames: dict[str, DataFrame], exact_below: int = 200) -> DataFrame:
    """Exact non-NULL counts and distinct estimates for every column of every table.

    One pass computes counts and HyperLogLog sketches.  Columns whose
    estimate is small get an exact distinct count in a second pass, through
    a set whose size that estimate bounds, so low-cardinality columns are exact.
    """
    spark = next(iter(frames.values())).sparkSession
    rows = []
    for table, df in frames.items():
        exprs = []
        for i, (name, dtype) in enumerate(df.dtypes):
            c = F.col(f"`{name}`")
            exprs += [F.count(c).alias(f"n{i}"), distinct_estimate(c, dtype).alias(f"d{i}")]
        stats = df.agg(*exprs).first()
        small = [i for i, _ in enumerate(df.columns) if stats[f"d{i}"] < exact_below]
        exact = {}
        if small:
            ex = df.agg(
                *[F.size(F.collect_set(F.col(f"`{df.columns[i]}`"))).alias(f"e{i}") for i in small]
            ).first()
            exact = {i: ex[f"e{i}"] for i in small}
        for i, name in enumerate(df.columns):
            rows.append((table, name, int(stats[f"n{i}"]), float(exact.get(i, stats[f"d{i}"]))))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, non_null bigint, distinct_estimate double"
    )


# --- reports over the gold reconciliation -----------------------------------------


def overall_status_view(gold: DataFrame) -> DataFrame:
    return gold.select(
        "emplid", "EmpowHR_Status", "PIV_Status", "AD_Account_Status",
        "ad_description", "missing_usaccess", "missing_ad", "Overall_Status",
    )


def review_note_view(gold: DataFrame) -> DataFrame:
    return gold.select(
        "emplid", "EmpowHR_Status", "PIV_Status", "AD_Account_Status", "ad_description",
        "missing_usaccess", "missing_ad", "empowhr_duplicate_count", "Review_Notes",
    )


def status_summary(gold: DataFrame) -> DataFrame:
    return gold.groupBy("mission_area", "Overall_Status").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("emplid").alias("people")
    )


def status_rollup(gold: DataFrame) -> DataFrame:
    grouped = gold.rollup("Overall_Status", "mission_area", "PIV_Status").agg(
        F.count(F.lit(1)).alias("rows"), F.grouping_id().alias("gid")
    )
    # grouping_id bits: Overall_Status=4, mission_area=2, PIV_Status=1 (1 = rolled up).
    level = F.when(F.col("gid") == 0, 3).when(F.col("gid") == 1, 2).when(F.col("gid") == 3, 1).otherwise(0)
    return grouped.select(
        level.cast("int").alias("level"), "mission_area", "PIV_Status", "Overall_Status", "rows"
    )


def person_statuses(gold: DataFrame) -> DataFrame:
    return (
        gold.where(F.col("emplid").isNotNull())
        .groupBy("emplid")
        .agg(
            _sorted_set(F.col("Overall_Status")).alias("statuses"),
            _sorted_set(F.when(F.col("Review_Notes") != "", F.col("Review_Notes"))).alias("notes"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def conflicting_statuses(gold: DataFrame) -> DataFrame:
    return person_statuses(gold).where(F.size("statuses") >= 2).select("emplid", "statuses", "rows")


def person_review_queue(gold: DataFrame) -> DataFrame:
    return person_statuses(gold).where(F.array_contains("statuses", "Needs Review")).select(
        "emplid", "statuses", "notes", "rows"
    )


def status_changes(matched: DataFrame, before, after) -> DataFrame:
    """People whose overall statuses differ between two dates, from the same matched records."""
    return (
        matched.where(F.col("emplid").isNotNull())
        .groupBy("emplid")
        .agg(
            _sorted_set(reconcile.overall_status(before)).alias("status_before"),
            _sorted_set(reconcile.overall_status(after)).alias("status_after"),
        )
        .where(F.col("status_before") != F.col("status_after"))
    )


def stale_logons(gold: DataFrame, as_of, idle_days: int = 90) -> DataFrame:
    day = rules.as_date(as_of)
    grouped = (
        gold.where(F.col("Overall_Status") == "Active")
        .groupBy("emplid", "samaccountname")
        .agg(F.max("ad_last_logon").alias("last_logon"))
    )
    last_day = utc_date(F.col("last_logon"))
    return grouped.where(
        F.col("last_logon").isNull() | (last_day < F.date_sub(day, idle_days))
    ).select("emplid", "samaccountname", "last_logon", F.datediff(day, last_day).alias("idle"))


def latest_decisions(decisions: DataFrame) -> DataFrame:
    """Each person's decision with the greatest decided_at (ties: greater decision text)."""
    return decisions.groupBy(F.col("emplid").cast("int").alias("emplid")).agg(
        F.max_by("decision", F.struct("decided_at", "decision")).alias("decision")
    )


def open_decisions(gold: DataFrame, decisions: DataFrame) -> DataFrame:
    """People whose latest decision has no effect yet, with what they can still use.

    A removal is open while an account or credential is active, an extension
    while no contract is.
    """
    latest = decisions.groupBy(F.col("emplid").cast("int").alias("emplid")).agg(
        F.max(F.struct("decided_at", "decision")).alias("last")
    )
    live = lambda status: F.col(status) == "Active"
    people = gold.where(F.col("emplid").isNotNull()).groupBy("emplid").agg(
        F.max(F.coalesce(live("EmpowHR_Status"), F.lit(False))).alias("contracted"),
        F.max(F.coalesce(live("AD_Account_Status"), F.lit(False)) | F.coalesce(live("PIV_Status"), F.lit(False))).alias("access"),
        _sorted_set(F.when(live("AD_Account_Status"), F.col("samaccountname"))).alias("accounts"),
        _sorted_set(F.when(live("PIV_Status"), F.col("mission_area"))).alias("mission_areas"),
    )
    decision = F.col("last.decision")
    is_open = ((decision == "remove_access") & F.col("access")) | ((decision == "extend_contract") & ~F.col("contracted"))
    return people.join(latest, "emplid").where(is_open).select(
        "emplid", "last.decision", "last.decided_at", "accounts", "mission_areas"
    )


def review_outcome_by_note(gold: DataFrame, decisions: DataFrame) -> DataFrame:
    pairs = gold.where(F.col("emplid").isNotNull()).select("emplid", "Review_Notes").distinct()
    return (
        pairs.join(latest_decisions(decisions), "emplid", "inner")
        .groupBy("Review_Notes", "decision")
        .agg(F.count_distinct("emplid").alias("people"))
    )


class QualityError(Exception):
    """The gold report breaks an invariant."""


def require_quality(checks: DataFrame) -> DataFrame:
    """The results of `gold_quality_checks`, computed once; QualityError if one failed."""
    rows = checks.collect()  # a row for each check
    if failed := [r["check"] for r in rows if not r["passed"]]:
        raise QualityError(f"gold report failed checks: {', '.join(failed)}")
    return checks.sparkSession.createDataFrame(rows, checks.schema)


def gold_quality_checks(gold: DataFrame, silver_roster: DataFrame, silver_credentials: DataFrame,
                        directory: DataFrame) -> DataFrame:
    """Invariants the rules guarantee, one row per check (violations, passed)."""
    roster = silver_roster.withColumn("emplid", normalize_key(F.col("ID"))).select("emplid")
    cred_n = (
        reconcile.keyed_credentials(silver_credentials).where(F.col("emplid").isNotNull())
        .groupBy("emplid").agg(F.count(F.lit(1)).alias("c"))
    )
    dir_n = (
        reconcile.valid_directory_keys(directory).where(F.col("emplid").isNotNull())
        .groupBy("emplid").agg(F.count(F.lit(1)).alias("d"))
    )
    expected = (
        roster.join(cred_n, "emplid", "left")
        .join(dir_n, "emplid", "left")
        .agg(F.sum(F.greatest(F.coalesce("c", F.lit(1)), F.lit(1)) * F.greatest(F.coalesce("d", F.lit(1)), F.lit(1))).alias("expected"))
    )
    flag_bad = reduce(
        lambda a, b: a | b,
        [F.coalesce(~F.col(c).isin(0, 1), F.lit(True)) for c in ("missing_usaccess", "missing_ad", "is_duplicate_emplid")],
    )
    observed = gold.agg(
        F.count(F.lit(1)).alias("actual"),
        F.count(F.when(F.col("Overall_Status").isNull(), 1)).alias("status_not_null"),
        F.count(F.when(F.col("Review_Notes").isNull(), 1)).alias("notes_not_null"),
        F.count(F.when(F.col("Review_Notes") == rules.NOTE_EXPIRED_ACTIVE_AD, 1)).alias("unreachable_note"),
        F.count(F.when(flag_bad, 1)).alias("flags_binary"),
    )
    law = F.abs(F.col("actual") - expected.select(F.coalesce(F.col("expected"), F.lit(0))).scalar())
    checks = observed.select(
        F.stack(
            F.lit(5),
            F.lit("row_count_law"), law.cast("bigint"),
            F.lit("status_not_null"), F.col("status_not_null").cast("bigint"),
            F.lit("notes_not_null"), F.col("notes_not_null").cast("bigint"),
            F.lit("unreachable_note"), F.col("unreachable_note").cast("bigint"),
            F.lit("flags_binary"), F.col("flags_binary").cast("bigint"),
        ).alias("check", "violations")
    )
    return checks.withColumn("passed", F.col("violations") == 0)
