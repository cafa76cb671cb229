"""Packaged jobs: each takes a SparkSession and the folder holding the input
tables and returns a DataFrame.  Jobs that also maintain tables (quarantine,
current accounts, bronze, exports) write them under a fresh folder beside
the session's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlink.operators import cells as cell_ops
from rosterlink.operators import cleanse, ingest, reconcile, reports
from rosterlink.plans import bronze
from rosterlink.plans.common import (
    REPORT_DATE,
    RUN_TIME,
    credential_feeds,
    directory,
    master_status,
    silver_credentials,
    silver_roster,
)
from rosterlink.session import work_dir
from rosterlink.sources import landing, tables
from rosterlink.sources.audit import audit_log_from_table

# Report dates compared by the status-change job.
CHANGE_BEFORE = "2026-03-01"
CHANGE_AFTER = "2026-06-15"


def _t(spark, folder, name):
    return tables.read_table(spark, folder, name)


def _log(spark, folder):
    return audit_log_from_table(_t(spark, folder, "ingest_log"))


def _routed_landed(spark, folder):
    landed = _t(spark, folder, "landed_files").select("file_name", "modified")
    return ingest.route_files(landed, _t(spark, folder, "file_routes"))


# --- gold reconciliation -----------------------------------------------------------


def gold_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 28-column reconciliation report for the default report date."""
    return master_status(spark, folder, REPORT_DATE, RUN_TIME)


def overall_status(spark, folder):
    return reports.overall_status_view(gold_report(spark, folder))


def review_note(spark, folder):
    return reports.review_note_view(gold_report(spark, folder))


def status_summary(spark, folder):
    return reports.status_summary(gold_report(spark, folder))


def status_rollup(spark, folder):
    return reports.status_rollup(gold_report(spark, folder))


def status_changes(spark, folder):
    matched = reconcile.matched_records(
        silver_roster(spark, folder), silver_credentials(spark, folder), directory(spark, folder)
    )
    return reports.status_changes(matched, CHANGE_BEFORE, CHANGE_AFTER)


def person_review_queue(spark, folder):
    return reports.person_review_queue(gold_report(spark, folder))


def conflicting_statuses(spark, folder):
    return reports.conflicting_statuses(gold_report(spark, folder))


def stale_logons(spark, folder):
    return reports.stale_logons(gold_report(spark, folder), REPORT_DATE)


def review_outcome_by_note(spark, folder):
    return reports.review_outcome_by_note(gold_report(spark, folder), _t(spark, folder, "review_decisions"))


def open_decisions(spark, folder):
    return reports.open_decisions(gold_report(spark, folder), _t(spark, folder, "review_decisions"))


def gold_quality_checks(spark, folder):
    """Invariant checks of the gold report; raises when any check fails."""
    checks = reports.gold_quality_checks(
        gold_report(spark, folder),
        silver_roster(spark, folder),
        silver_credentials(spark, folder),
        directory(spark, folder),
    )
    return reports.require_quality(checks)


def export_review_files(spark, folder):
    """Needs Review rows written as one CSV sub-folder per mission area."""
    from rosterlink.plans.exports import export_review_files as export

    out = work_dir(spark, "review_exports")
    return export(gold_report(spark, folder), out)


def review_decision_model(spark, folder):
    from rosterlink.operators.learn import suggest_decisions

    return suggest_decisions(gold_report(spark, folder), _t(spark, folder, "review_decisions"))


# --- keys, silver and per-source reports ---------------------------------------------


def _raw_keys(spark, folder):
    return reports.raw_keys(
        _t(spark, folder, tables.ROSTER), credential_feeds(spark, folder), directory(spark, folder)
    )


def normalize_key(spark, folder):
    return reports.normalize_key_report(_raw_keys(spark, folder))


def key_quality_report(spark, folder):
    return reports.key_quality_report(_raw_keys(spark, folder))


def contract_status(spark, folder):
    return reports.contract_status_view(silver_roster(spark, folder), REPORT_DATE)


def credential_status(spark, folder):
    return reports.credential_status_view(silver_credentials(spark, folder))


def account_status(spark, folder):
    return reports.account_status_view(directory(spark, folder))


def valid_directory_keys(spark, folder):
    return reconcile.valid_directory_keys(directory(spark, folder))


def roster_duplicates(spark, folder):
    return reports.roster_duplicates(silver_roster(spark, folder))


def _quarantine(spark, failing: DataFrame, table: str) -> DataFrame:
    root = work_dir(spark, "quarantine")
    return tables.overwrite_snapshot(spark, failing, f"quarantine.{table}", root)


def roster_validation(spark, folder):
    """Failing roster rows, written to the roster quarantine table (silver unchanged)."""
    failing = reports.roster_validation(silver_roster(spark, folder), REPORT_DATE)
    return _quarantine(spark, failing, "contractor_roster")


def credential_validation(spark, folder):
    failing = reports.credential_validation(silver_credentials(spark, folder))
    return _quarantine(spark, failing, "credentials")


def expirations_by_month(spark, folder):
    return reports.expirations_by_month(silver_roster(spark, folder), REPORT_DATE)


def expired_cards_active(spark, folder):
    return reports.expired_cards_active(silver_credentials(spark, folder), REPORT_DATE)


def issuance_status_profile(spark, folder):
    return reports.issuance_status_profile(silver_credentials(spark, folder))


def mission_area_match_rates(spark, folder):
    return reports.mission_area_match_rates(
        silver_credentials(spark, folder), silver_roster(spark, folder), directory(spark, folder)
    )


def multi_area_credentials(spark, folder):
    return reports.multi_area_credentials(silver_credentials(spark, folder))


def orphan_credentials(spark, folder):
    return reports.orphan_credentials(silver_credentials(spark, folder), silver_roster(spark, folder))


def orphan_directory_accounts(spark, folder):
    return reports.orphan_directory_accounts(directory(spark, folder), silver_roster(spark, folder))


def access_without_contract(spark, folder):
    return reports.access_without_contract(directory(spark, folder), silver_roster(spark, folder), REPORT_DATE)


def logons_outside_contract(spark, folder):
    """Directory logons on days that none of the person's contracts covered."""
    from rosterlink.operators import coverage

    return coverage.logons_outside_contract(directory(spark, folder), silver_roster(spark, folder))


def upn_mismatch(spark, folder):
    return reports.upn_mismatch(silver_credentials(spark, folder), directory(spark, folder))


def name_match_candidates(spark, folder):
    return reports.name_match_candidates(silver_credentials(spark, folder), directory(spark, folder))


def duplicate_directory_accounts(spark, folder):
    return reports.duplicate_directory_accounts(directory(spark, folder))


def leave_marker_gaps(spark, folder):
    return reports.leave_marker_gaps(directory(spark, folder))


def heavy_hitter_keys(spark, folder):
    return reports.heavy_hitter_keys(directory(spark, folder))


def logon_age_quantiles(spark, folder):
    return reports.logon_age_quantiles(directory(spark, folder), REPORT_DATE)


def approx_distinct_people(spark, folder):
    return reports.approx_distinct_people(silver_credentials(spark, folder))


def column_profile(spark, folder):
    return reports.column_profile(
        {"contractor_roster": _t(spark, folder, tables.ROSTER), "directory_accounts": directory(spark, folder)}
    )


def feed_schema_drift(spark, folder):
    return cleanse.feed_schema_drift(spark, credential_feeds(spark, folder))


def silver_roster_table(spark, folder):
    """Build the silver roster table and store it, replacing the previous snapshot."""
    root = work_dir(spark, "silver")
    return tables.overwrite_snapshot(spark, silver_roster(spark, folder), "silver.roster", root)


def silver_credentials_table(spark, folder):
    """Build the silver credential table and store it, replacing the previous snapshot."""
    silver = cleanse.silver_credentials(credential_feeds(spark, folder), RUN_TIME)
    if silver is None:
        raise FileNotFoundError(f"no credential feed in {folder}; previous silver table kept")
    root = work_dir(spark, "silver")
    return tables.overwrite_snapshot(spark, silver, "silver.credentials", root)


def row_counts(spark, folder):
    inputs = [tables.ROSTER, *tables.CREDENTIAL_FEEDS, tables.DIRECTORY]
    parts = [_t(spark, folder, n).agg(F.count(F.lit(1)).alias("row_count")).withColumn("table_name", F.lit(n)) for n in inputs]
    parts.append(silver_roster(spark, folder).agg(F.count(F.lit(1)).alias("row_count")).withColumn("table_name", F.lit("silver_roster")))
    parts.append(
        silver_credentials(spark, folder).agg(F.count(F.lit(1)).alias("row_count")).withColumn("table_name", F.lit("silver_credentials"))
    )
    return reduce(lambda a, b: a.unionByName(b), parts).select("table_name", "row_count")


def directory_latest_accounts(spark, folder):
    """Upsert every directory export row into the current-accounts table and return it."""
    from rosterlink.plans.accounts import table_for, upsert_accounts

    return upsert_accounts(spark, directory(spark, folder), table_for(folder), work_dir(spark, "directory_current"))


def person_resolution(spark, folder):
    from rosterlink.operators.graph import person_components

    return person_components(
        silver_roster(spark, folder), silver_credentials(spark, folder), directory(spark, folder)
    )


# --- landing folder and ingest ----------------------------------------------------------


def route_files(spark, folder):
    return _routed_landed(spark, folder).select("file_name", "table_name", "priority")


def last_success(spark, folder):
    return ingest.last_success(_log(spark, folder))


def detect_changes(spark, folder):
    changes = ingest.detect_changes(_routed_landed(spark, folder), ingest.last_success(_log(spark, folder)))
    return changes.select("file_name", "table_name", "modified", "prev_modified", "change")


def pick_snapshot(spark, folder):
    changes = ingest.detect_changes(_routed_landed(spark, folder), ingest.last_success(_log(spark, folder)))
    return ingest.pick_snapshot(changes)


def latest_run(spark, folder):
    return ingest.newest_run(_log(spark, folder))


def run_summary(spark, folder):
    return ingest.run_summary(_log(spark, folder))


def file_load_history(spark, folder):
    return ingest.file_load_history(_log(spark, folder))


def ingest_failures(spark, folder):
    return ingest.ingest_failures(_log(spark, folder))


def ingest_lag(spark, folder):
    return ingest.ingest_lag(_log(spark, folder))


def _landed(spark, folder):
    return _t(spark, folder, "landed_files")


def csv_scan(spark, folder):
    return landing.csv_scan(_landed(spark, folder))


def workbook_scan(spark, folder):
    return landing.workbook_scan(_landed(spark, folder))


def promote_header(spark, folder, header_row: int = 1):
    cells = landing.workbook_scan(_landed(spark, folder), header_row)
    return cells.where(F.col("error").isNull()).drop("error")


def read_landed(spark, folder):
    return landing.read_landed(_landed(spark, folder))


def drop_empty_columns(spark, folder):
    return cell_ops.drop_empty_columns(landing.read_landed(_landed(spark, folder)))


def drop_unnamed_columns(spark, folder):
    return cell_ops.drop_unnamed_columns(drop_empty_columns(spark, folder))


def sanitize_columns(spark, folder):
    return cell_ops.sanitize_columns(drop_unnamed_columns(spark, folder))


def infer_column_types(spark, folder):
    cells = landing.read_landed(_landed(spark, folder))
    named = cell_ops.sanitize_columns(cell_ops.drop_unnamed_columns(cell_ops.drop_empty_columns(cells)))
    return cell_ops.infer_column_types(cells, named).select("file_name", "column_name", "type")


def _ingest(spark, folder, history):
    root = work_dir(spark, f"ingest_{history}")
    return bronze.ingest_bronze(
        spark,
        _landed(spark, folder),
        _t(spark, folder, "file_routes"),
        log_dir=f"{root}/log",
        bronze_root=f"{root}/bronze",
        now=RUN_TIME,
        history=history,
        log=_log(spark, folder),
    )


def ingest_bronze(spark, folder):
    """Load changed landed files into bronze (full audit history) and return the run's log rows."""
    return _ingest(spark, folder, "all")


def ingest_literal_history(spark, folder):
    """As ingest_bronze, but last successes come only from the newest logged run."""
    return _ingest(spark, folder, "latest")


def _snapshots(spark, folder):
    from rosterlink.operators.history import landed_snapshots

    return landed_snapshots(_landed(spark, folder), _t(spark, folder, "file_routes"), work_dir(spark, "snapshots"))


def export_health(spark, folder):
    """Every landed export compared with the one before it."""
    from rosterlink.operators import history

    return history.export_health(*_snapshots(spark, folder))


def status_history(spark, folder):
    """Dated contract and credential states of every person, from all landed exports."""
    from rosterlink.operators import history

    snapshots, _, rows = _snapshots(spark, folder)
    return history.status_history(snapshots, rows)


def status_trend(spark, folder):
    """How the overall statuses developed from day to day, replayed from all landed exports."""
    from rosterlink.operators import history

    snapshots, _, rows = _snapshots(spark, folder)
    return history.status_trend(snapshots, rows, directory(spark, folder))


def roster_version_diff(spark, folder):
    from rosterlink.operators.versions import roster_version_diff as diff

    return diff(_landed(spark, folder), _t(spark, folder, "file_routes"))


# Catalog databases of the daily-refresh job, apart from the other jobs' tables.
_DAILY_DATABASES = {"database": "daily_bronze", "silver_database": "daily_silver", "gold_database": "daily_gold"}


def refresh_all(spark, folder):
    """The whole daily run from the landing folder on; returns the stored gold report."""
    from rosterlink.plans import refresh

    root = work_dir(spark, "refresh_all")
    databases = {"database": "run_bronze", "silver_database": "run_silver", "gold_database": "run_gold"}
    return refresh.refresh_all(
        spark, _landed(spark, folder), _t(spark, folder, "file_routes"), directory(spark, folder), root,
        RUN_TIME, REPORT_DATE, **databases,
    )


def resume_after_stop(spark, folder):
    """A daily refresh stopped after its first bronze table, then rerun to completion.

    Returns the audit log after the rerun: each planned file appears once.
    """
    from rosterlink.plans import refresh

    root = work_dir(spark, "daily_refresh")
    landed, routes = _landed(spark, folder), _t(spark, folder, "file_routes")

    class Stopped(Exception):
        pass

    def stop_after_first(table, file_name):
        raise Stopped(f"stopped after loading {table}")

    try:
        refresh.refresh_all(
            spark, landed, routes, directory(spark, folder), root, RUN_TIME, REPORT_DATE,
            on_table_loaded=stop_after_first, **_DAILY_DATABASES,
        )
    except Stopped:
        pass
    refresh.refresh_all(
        spark, landed, routes, directory(spark, folder), root, RUN_TIME, REPORT_DATE, **_DAILY_DATABASES
    )
    return refresh.log_of(spark, root)
