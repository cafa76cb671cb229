"""Reference SQL for the packaged jobs whose result plain SQL can state.

Each constant is a DuckDB query over the input tables registered as views
under their own names, written independently of the DataFrame code, with the
same report date and run time as the jobs.  Tests compare job output with
these rows.  Shared pieces (the id rule, the silver tables) are common table
expressions composed into each statement.
"""

from __future__ import annotations

AS_OF = "DATE '2026-06-15'"
NOW = "TIMESTAMPTZ '2026-07-01 08:00:00+00'"


def _key(expr: str) -> str:
    """The 32-bit id rule: outer spaces off, sign/digits/fraction, truncate, range-check."""
    return rf"TRY_CAST(regexp_extract(trim(CAST({expr} AS VARCHAR), ' '), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER)"


def _expire_on(expr: str) -> str:
    return (
        rf"CASE WHEN regexp_full_match(trim({expr}, ' '), "
        rf"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{1,2}}:[0-9]{{2}}(:[0-9]{{2}}(\.[0-9]*)?)?)?') "
        rf"THEN TRY_CAST(substr(trim({expr}, ' '), 1, 10) AS DATE) END"
    )


def _not_all_null(cols: list[str]) -> str:
    return "NOT (" + " AND ".join(f"{c} IS NULL" for c in cols) + ")"


_ROSTER_COLS = ["ID", "Account_No", "Contract_Status", "Begin_Date", "Expire_Date", "Justify", "Description"]

SILVER_ROSTER_CTE = f"""
silver_roster AS (
  SELECT trim(ID, ' ') AS ID, trim(Account_No, ' ') AS Account_No, trim(Contract_Status, ' ') AS Contract_Status,
         Begin_Date, trim(Expire_Date, ' ') AS Expire_Date, trim(Justify, ' ') AS Justify,
         trim(Description, ' ') AS Description, {NOW} AS ingest_date
  FROM contractor_roster
  WHERE {_not_all_null(_ROSTER_COLS)}
),
roster_keyed AS (
  SELECT *, {_key('ID')} AS emplid, {_expire_on('Expire_Date')} AS expire_on,
         CASE WHEN Contract_Status = 'A' AND {_expire_on('Expire_Date')} >= {AS_OF} THEN 'Active' ELSE 'Inactive' END
           AS EmpowHR_Status
  FROM silver_roster
)"""

_ERS_ID = "CASE WHEN Employee_ID = floor(Employee_ID) THEN CAST(CAST(Employee_ID AS HUGEINT) AS VARCHAR) ELSE CAST(Employee_ID AS VARCHAR) END"
_ARS = ["Employee_ID", "Last_Name", "First_Name", "Middle_Name", "Employment_Status", "Org_Association_Category", "Current_Issuance_Status", "UPN", "Card_Expiry"]
_ERS = ["Last_Name", "First_Name", "Employee_ID", "Current_Issuance_Status", "UPN", "Org_Association_Category", "Employment_Status", "Middle_Name"]
_NASS = ["Employee_ID", "First_Name", "Last_Name", "Org_Association_Category", "Current_Issuance_Status", "Employment_Status", "UPN", "Card_Expiry"]
_NIFA = ["Employee_ID", "Last_Name", "First_Name", "Current_Issuance_Status", "Org_Association_Category", "Employment_Status"]


def _feed(table: str, area: str, cols: list[str], id_expr: str) -> str:
    def c(name, kind="s"):
        if name not in cols:
            return "CAST(NULL AS DATE)" if kind == "d" else "CAST(NULL AS VARCHAR)"
        return name if kind == "d" else f"trim({name}, ' ')"

    return f"""SELECT trim({id_expr}, ' ') AS Employee_ID, {c('Last_Name')} AS Last_Name, {c('First_Name')} AS First_Name,
         {c('Middle_Name')} AS Middle_Name, {c('Employment_Status')} AS Employment_Status,
         {c('Org_Association_Category')} AS Org_Association_Category,
         {c('Current_Issuance_Status')} AS Current_Issuance_Status, {c('UPN')} AS UPN,
         {c('Card_Expiry', 'd')} AS Card_Expiry, '{area}' AS mission_area, {NOW} AS ingest_date
  FROM {table} WHERE {_not_all_null(cols)}"""


SILVER_CREDENTIALS_CTE = f"""
silver_credentials AS (
  {_feed('badge_feed_ars', 'ARS', _ARS, 'CAST(Employee_ID AS VARCHAR)')}
  UNION ALL
  {_feed('badge_feed_ers', 'ERS', _ERS, _ERS_ID)}
  UNION ALL
  {_feed('badge_feed_nass', 'NASS', _NASS, 'Employee_ID')}
  UNION ALL
  {_feed('badge_feed_nifa', 'NIFA', _NIFA, 'CAST(Employee_ID AS VARCHAR)')}
),
creds_keyed AS (
  SELECT *, {_key('Employee_ID')} AS emplid,
         CASE WHEN Current_Issuance_Status = 'TERMINATED' THEN 'Terminated'
              WHEN Current_Issuance_Status = 'SUSPENDED' THEN 'Suspended'
              WHEN Current_Issuance_Status IN ('ACTIVE', 'ISSUANCE REQUEST PENDING', 'CARD PRINTING IN PROCESS',
                   'CARD DELIVERED', 'CREDENTIAL IN TRANSIT', 'PRINTING COMPLETE') THEN 'Active'
              ELSE 'Unknown' END AS PIV_Status
  FROM silver_credentials
)"""

DIRECTORY_CTE = f"""
valid_dir AS (
  SELECT *, {_key('employeeid')} AS emplid
  FROM directory_accounts
  WHERE employeeid IS NOT NULL AND employeeid <> '' AND employeeid <> '0.0'
),
dir_keyed AS (
  SELECT *, CASE WHEN accountdisabled = 'Disabled' THEN 'Disabled' ELSE 'Active' END AS AD_Account_Status
  FROM valid_dir
)"""

_ROSTER = f"WITH {SILVER_ROSTER_CTE}"
_CREDS = f"WITH {SILVER_CREDENTIALS_CTE}"
_DIR = f"WITH {DIRECTORY_CTE}"

VALID_DIRECTORY_KEYS_SQL = f"""{_DIR}
SELECT employeeid, displayname, samaccountname, userprincipalname, description, accountdisabled,
       lastlogon, accountlastmodified, ingest_date, emplid
FROM valid_dir"""

ACCOUNT_STATUS_SQL = f"""{_DIR}
SELECT employeeid, samaccountname, accountdisabled, AD_Account_Status FROM dir_keyed"""

CONTRACT_STATUS_SQL = f"""{_ROSTER}
SELECT ID, Contract_Status, Expire_Date, expire_on, EmpowHR_Status FROM roster_keyed"""

CREDENTIAL_STATUS_SQL = f"""{_CREDS}
SELECT mission_area, Employee_ID, Current_Issuance_Status, PIV_Status FROM creds_keyed"""

ROSTER_DUPLICATES_SQL = f"""{_ROSTER}
SELECT emplid, count(*) AS roster_rows, CASE WHEN count(*) > 1 THEN 1 ELSE 0 END AS is_duplicate_emplid
FROM roster_keyed GROUP BY emplid"""

ROSTER_VALIDATION_SQL = f"""{_ROSTER},
reasons AS (
  SELECT ID, Contract_Status, Expire_Date,
    CASE WHEN ID IS NULL OR ID = '' THEN 'missing_id'
         WHEN emplid IS NULL THEN 'bad_id'
         WHEN Contract_Status IS NULL OR Contract_Status NOT IN ('A', 'I', 'T') THEN 'bad_status'
         WHEN Expire_Date IS NOT NULL AND Expire_Date <> '' AND expire_on IS NULL THEN 'bad_expiry'
         WHEN Expire_Date IS NULL OR Expire_Date = '' THEN 'missing_expiry'
    END AS reason
  FROM roster_keyed
)
SELECT * FROM reasons WHERE reason IS NOT NULL"""

CREDENTIAL_VALIDATION_SQL = f"""{_CREDS},
reasons AS (
  SELECT mission_area, Employee_ID, Current_Issuance_Status,
    CASE WHEN Employee_ID IS NULL OR Employee_ID = '' THEN 'missing_id'
         WHEN emplid IS NULL THEN 'bad_id'
         WHEN PIV_Status = 'Unknown' THEN 'unknown_issuance'
         WHEN UPN IS NULL OR UPN = '' THEN 'missing_upn'
    END AS reason
  FROM creds_keyed
)
SELECT * FROM reasons WHERE reason IS NOT NULL"""

EXPIRATIONS_BY_MONTH_SQL = f"""{_ROSTER}
SELECT CAST(date_trunc('month', expire_on) AS DATE) AS month, count(*) AS contracts,
       count(*) FILTER (WHERE EmpowHR_Status = 'Active') AS active
FROM roster_keyed WHERE expire_on IS NOT NULL GROUP BY 1"""

EXPIRED_CARDS_ACTIVE_SQL = f"""{_CREDS}
SELECT mission_area, Employee_ID, emplid, Current_Issuance_Status, Card_Expiry,
       CAST({AS_OF} - Card_Expiry AS INTEGER) AS days_over
FROM creds_keyed WHERE PIV_Status = 'Active' AND Card_Expiry IS NOT NULL AND Card_Expiry < {AS_OF}"""

ISSUANCE_STATUS_PROFILE_SQL = f"""{_CREDS}
SELECT mission_area, Current_Issuance_Status, any_value(PIV_Status) AS PIV_Status, count(*) AS rows
FROM creds_keyed GROUP BY mission_area, Current_Issuance_Status"""

MULTI_AREA_CREDENTIALS_SQL = f"""{_CREDS}
SELECT emplid, list_sort(list(DISTINCT mission_area)) AS areas, count(*) AS rows
FROM creds_keyed WHERE emplid IS NOT NULL GROUP BY emplid HAVING count(DISTINCT mission_area) >= 2"""

ORPHAN_CREDENTIALS_SQL = f"""WITH {SILVER_ROSTER_CTE},{SILVER_CREDENTIALS_CTE}
SELECT mission_area, Employee_ID, emplid, Last_Name, First_Name, PIV_Status
FROM creds_keyed c
WHERE c.emplid IS NULL OR NOT EXISTS (SELECT 1 FROM roster_keyed r WHERE r.emplid = c.emplid)"""

ORPHAN_DIRECTORY_ACCOUNTS_SQL = f"""WITH {SILVER_ROSTER_CTE},{DIRECTORY_CTE}
SELECT employeeid, emplid, samaccountname, AD_Account_Status, lastlogon
FROM dir_keyed d
WHERE d.emplid IS NULL OR NOT EXISTS (SELECT 1 FROM roster_keyed r WHERE r.emplid = d.emplid)"""

ACCESS_WITHOUT_CONTRACT_SQL = f"""WITH {SILVER_ROSTER_CTE},{DIRECTORY_CTE},
inactive_people AS (
  SELECT emplid FROM roster_keyed WHERE emplid IS NOT NULL
  GROUP BY emplid HAVING bool_and(EmpowHR_Status = 'Inactive')
)
SELECT d.emplid, d.samaccountname, d.description, d.lastlogon
FROM dir_keyed d JOIN inactive_people p ON d.emplid = p.emplid
WHERE d.AD_Account_Status = 'Active'"""

LOGONS_OUTSIDE_CONTRACT_SQL = f"""
WITH {SILVER_ROSTER_CTE}, {DIRECTORY_CTE},
contracts AS (SELECT emplid, Begin_Date, expire_on FROM roster_keyed WHERE emplid IS NOT NULL),
covering AS (SELECT * FROM contracts WHERE expire_on >= coalesce(Begin_Date, expire_on)),
logons AS (
  SELECT DISTINCT emplid, samaccountname, lastlogon, CAST(lastlogon AT TIME ZONE 'UTC' AS DATE) AS day FROM dir_keyed
  WHERE emplid IN (SELECT emplid FROM contracts) AND CAST(lastlogon AT TIME ZONE 'UTC' AS DATE) <> DATE '1601-01-01'
)
SELECT emplid, samaccountname, lastlogon,
       max(expire_on) FILTER (expire_on < day) AS covered_until, min(Begin_Date) FILTER (Begin_Date > day) AS covered_from
FROM logons LEFT JOIN covering USING (emplid)
GROUP BY emplid, samaccountname, lastlogon, day
HAVING NOT coalesce(bool_or(day <= expire_on AND (Begin_Date IS NULL OR day >= Begin_Date)), false)"""

MISSION_AREA_MATCH_RATES_SQL = f"""WITH {SILVER_ROSTER_CTE},{SILVER_CREDENTIALS_CTE},{DIRECTORY_CTE},
flags AS (
  SELECT c.mission_area,
         c.emplid IN (SELECT emplid FROM roster_keyed WHERE emplid IS NOT NULL) AS on_roster,
         c.emplid IN (SELECT emplid FROM valid_dir WHERE emplid IS NOT NULL) AS with_account
  FROM creds_keyed c
)
SELECT mission_area, count(*) AS credentials,
       count(*) FILTER (WHERE coalesce(on_roster, false)) AS on_roster,
       count(*) FILTER (WHERE coalesce(with_account, false)) AS with_account,
       count(*) FILTER (WHERE coalesce(on_roster, false)) / count(*) AS roster_share,
       count(*) FILTER (WHERE coalesce(with_account, false)) / count(*) AS account_share
FROM flags GROUP BY mission_area"""

UPN_MISMATCH_SQL = f"""WITH {SILVER_CREDENTIALS_CTE},{DIRECTORY_CTE}
SELECT c.emplid, c.mission_area, c.UPN, d.samaccountname, d.userprincipalname
FROM creds_keyed c JOIN valid_dir d ON c.emplid = d.emplid
WHERE c.UPN IS NOT NULL AND d.userprincipalname IS NOT NULL
  AND lower(trim(c.UPN, ' ')) <> lower(trim(d.userprincipalname, ' '))"""

DUPLICATE_DIRECTORY_ACCOUNTS_SQL = f"""{_DIR}
SELECT emplid, list_sort(list(DISTINCT samaccountname)) AS accounts, count(*) AS rows
FROM valid_dir WHERE emplid IS NOT NULL GROUP BY emplid HAVING count(DISTINCT samaccountname) >= 2"""

LEAVE_MARKER_GAPS_SQL = f"""{_DIR}
SELECT description, count(*) AS accounts FROM valid_dir
WHERE description IS NOT NULL
  AND (contains(lower(description), 'lwop') OR contains(lower(description), 'coming back'))
  AND NOT contains(description, 'LWOP') AND NOT contains(description, 'coming back')
GROUP BY description"""

HEAVY_HITTER_KEYS_SQL = """
WITH counts AS (
  SELECT employeeid, count(*) AS rows FROM directory_accounts WHERE employeeid IS NOT NULL GROUP BY employeeid
)
SELECT employeeid, rows, rows / (SELECT count(*) FROM directory_accounts) AS share,
       CAST(row_number() OVER (ORDER BY rows DESC, employeeid ASC) AS INTEGER) AS rank
FROM counts ORDER BY rows DESC, employeeid ASC LIMIT 10"""

DIRECTORY_LATEST_ACCOUNTS_SQL = """
SELECT employeeid, displayname, samaccountname, userprincipalname, description, accountdisabled,
       lastlogon, accountlastmodified, ingest_date
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY samaccountname
    ORDER BY accountlastmodified DESC NULLS LAST, ingest_date DESC NULLS LAST, lastlogon DESC NULLS LAST,
             employeeid DESC NULLS LAST, displayname DESC NULLS LAST, userprincipalname DESC NULLS LAST,
             description DESC NULLS LAST, accountdisabled DESC NULLS LAST) AS rn
  FROM directory_accounts
) WHERE rn = 1"""

ROUTED_CTE = """
routed AS (
  SELECT f.file_name, f.modified,
         arg_min(r.table_name, r.priority) AS table_name, min(r.priority) AS priority
  FROM landed_files f LEFT JOIN file_routes r ON contains(lower(f.file_name), lower(r.pattern))
  GROUP BY f.file_name, f.modified
),
seen AS (
  SELECT file_name, max(file_last_modified) AS last_modified FROM ingest_log WHERE status = 'success' GROUP BY file_name
),
changes AS (
  SELECT r.file_name, r.table_name, r.modified, s.last_modified AS prev_modified,
         CASE WHEN s.last_modified IS NULL THEN 'NEW' WHEN r.modified > s.last_modified THEN 'MODIFIED' ELSE 'SKIP' END
           AS change
  FROM routed r LEFT JOIN seen s ON r.file_name = s.file_name
  WHERE r.table_name IS NOT NULL
)"""

ROUTE_FILES_SQL = f"WITH {ROUTED_CTE} SELECT file_name, table_name, priority FROM routed"

DETECT_CHANGES_SQL = f"WITH {ROUTED_CTE} SELECT file_name, table_name, modified, prev_modified, change FROM changes"

PICK_SNAPSHOT_SQL = f"""WITH {ROUTED_CTE}
SELECT table_name, file_name, modified, change, change IN ('NEW', 'MODIFIED') AS load
FROM (SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY modified DESC, file_name DESC) AS rn FROM changes)
WHERE rn = 1"""

LAST_SUCCESS_SQL = """
SELECT file_name, max(file_last_modified) AS last_modified,
       arg_max(run_id, (file_last_modified, run_id)) AS last_run_id, count(*) AS successes
FROM ingest_log WHERE status = 'success' GROUP BY file_name"""

LATEST_RUN_SQL = """
SELECT run_id, file_name, table_name, row_count, file_last_modified, source_folder, ingested_at, status
FROM ingest_log WHERE run_id = (SELECT max(run_id) FROM ingest_log)"""

RUN_SUMMARY_SQL = """
SELECT run_id, CASE WHEN status = 'success' THEN 'success' ELSE 'failed' END AS outcome,
       count(*) AS files, CAST(coalesce(sum(row_count), 0) AS BIGINT) AS rows
FROM ingest_log GROUP BY 1, 2"""

FILE_LOAD_HISTORY_SQL = """
SELECT file_name, count(*) AS attempts, count(*) FILTER (WHERE status = 'success') AS successes,
       count(*) FILTER (WHERE status <> 'success') AS failures,
       min(ingested_at) AS first_attempt_at, max(ingested_at) AS last_attempt_at,
       arg_max(status, (ingested_at, run_id)) AS last_status,
       arg_max(row_count, (ingested_at, run_id)) FILTER (WHERE status = 'success') AS loaded_rows
FROM ingest_log GROUP BY file_name"""

INGEST_FAILURES_SQL = """
SELECT CASE WHEN starts_with(status, 'failed: ') THEN substr(status, 9) ELSE status END AS error,
       count(*) AS failures, count(DISTINCT file_name) AS files, max(ingested_at) AS last_failed_at
FROM ingest_log WHERE status <> 'success' GROUP BY 1"""

INGEST_LAG_SQL = """
SELECT table_name, count(*) AS loads,
       avg((epoch_us(ingested_at) - epoch_us(file_last_modified)) / 3600000000.0) AS mean_lag_hours,
       max((epoch_us(ingested_at) - epoch_us(file_last_modified)) / 3600000000.0) AS max_lag_hours,
       max(ingested_at) AS last_load_at
FROM ingest_log WHERE status = 'success' GROUP BY table_name"""

ROW_COUNTS_SQL = f"""WITH {SILVER_ROSTER_CTE},{SILVER_CREDENTIALS_CTE}
SELECT 'contractor_roster' AS table_name, count(*) AS row_count FROM contractor_roster
UNION ALL SELECT 'badge_feed_ars', count(*) FROM badge_feed_ars
UNION ALL SELECT 'badge_feed_ers', count(*) FROM badge_feed_ers
UNION ALL SELECT 'badge_feed_nass', count(*) FROM badge_feed_nass
UNION ALL SELECT 'badge_feed_nifa', count(*) FROM badge_feed_nifa
UNION ALL SELECT 'directory_accounts', count(*) FROM directory_accounts
UNION ALL SELECT 'silver_roster', count(*) FROM silver_roster
UNION ALL SELECT 'silver_credentials', count(*) FROM silver_credentials"""

SILVER_CREDENTIALS_SQL = f"{_CREDS} SELECT * EXCLUDE (emplid, PIV_Status) FROM creds_keyed"

REFERENCE_SQL = {
    "valid_directory_keys": VALID_DIRECTORY_KEYS_SQL,
    "account_status": ACCOUNT_STATUS_SQL,
    "contract_status": CONTRACT_STATUS_SQL,
    "credential_status": CREDENTIAL_STATUS_SQL,
    "roster_duplicates": ROSTER_DUPLICATES_SQL,
    "roster_validation": ROSTER_VALIDATION_SQL,
    "credential_validation": CREDENTIAL_VALIDATION_SQL,
    "expirations_by_month": EXPIRATIONS_BY_MONTH_SQL,
    "expired_cards_active": EXPIRED_CARDS_ACTIVE_SQL,
    "issuance_status_profile": ISSUANCE_STATUS_PROFILE_SQL,
    "multi_area_credentials": MULTI_AREA_CREDENTIALS_SQL,
    "orphan_credentials": ORPHAN_CREDENTIALS_SQL,
    "orphan_directory_accounts": ORPHAN_DIRECTORY_ACCOUNTS_SQL,
    "logons_outside_contract": LOGONS_OUTSIDE_CONTRACT_SQL,
    "access_without_contract": ACCESS_WITHOUT_CONTRACT_SQL,
    "mission_area_match_rates": MISSION_AREA_MATCH_RATES_SQL,
    "upn_mismatch": UPN_MISMATCH_SQL,
    "duplicate_directory_accounts": DUPLICATE_DIRECTORY_ACCOUNTS_SQL,
    "leave_marker_gaps": LEAVE_MARKER_GAPS_SQL,
    "heavy_hitter_keys": HEAVY_HITTER_KEYS_SQL,
    "directory_latest_accounts": DIRECTORY_LATEST_ACCOUNTS_SQL,
    "route_files": ROUTE_FILES_SQL,
    "detect_changes": DETECT_CHANGES_SQL,
    "pick_snapshot": PICK_SNAPSHOT_SQL,
    "last_success": LAST_SUCCESS_SQL,
    "latest_run": LATEST_RUN_SQL,
    "run_summary": RUN_SUMMARY_SQL,
    "file_load_history": FILE_LOAD_HISTORY_SQL,
    "ingest_failures": INGEST_FAILURES_SQL,
    "ingest_lag": INGEST_LAG_SQL,
    "row_counts": ROW_COUNTS_SQL,
    "silver_credentials": SILVER_CREDENTIALS_SQL,
}
