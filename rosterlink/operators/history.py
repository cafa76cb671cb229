"""What successive exports of the same table show: people, columns and states over time.

The bronze tables hold the newest snapshot only, so these reports read every
landed export again.  A person's appearances are compared along one window per
(table, person); no two snapshots are joined with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlink.functions import rules
from rosterlink.functions.keys import normalize_key
from rosterlink.operators import cells as cell_ops
from rosterlink.operators import ingest, reconcile
from rosterlink.operators.cleanse import ROSTER_COLUMNS
from rosterlink.operators.reports import utc_date
from rosterlink.sources import landing

ROSTER_TABLE = "contractor_roster_bronze"
# Stored rows take few bytes, by which Spark would give tens of millions to one task.
FILE_ROWS = 250_000
# The values that the rules for credentials give.
CREDENTIAL_STATUSES = ("Active", "Suspended", "Terminated", "Unknown")


def landed_snapshots(landed: DataFrame, routes: DataFrame, path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(snapshots, columns, rows) of all routed exports that could be loaded.

    snapshots: path, file_name, table_name, modified and number, counting each
    table's exports from 1 in order.  columns: path and column_name.  rows: path,
    emplid, state and expiry of each row with a value, and whether silver keeps
    it.  They and the parsed cells are kept under `path`.
    """
    spark = landed.sparkSession

    def store(df, name):
        # What is read back has its true size, by which Spark chooses how to join it.
        df.write.option("maxRecordsPerFile", FILE_ROWS).parquet(f"{path}/{name}", compression="zstd")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    # Routes need names only; contents are dealt out once, to be parsed.
    routed = store(
        ingest.route_files(landed.select("path", "file_name", "modified"), routes).where(F.col("table_name").isNotNull()), "routed"
    )
    # Paths are unique, file names need not be.
    contents = landed.select(F.col("path").alias("file_name"), "content")
    cells = landing.read_landed(contents.join(routed.select(F.col("path").alias("file_name")), "file_name", "left_semi"))
    cells.write.parquet(f"{path}/cells", compression="zstd")
    cells = spark.read.schema(cells.schema).parquet(f"{path}/cells")
    # A file that can't be read has a row with the error and no cells.
    good = cells.where(F.col("error").isNull())
    named = cell_ops.sanitize_columns(cell_ops.drop_unnamed_columns(cell_ops.drop_empty_columns(good)))
    columns = store(named.select(F.col("file_name").alias("path"), "col_no", "column_name"), "columns")
    order = Window.partitionBy("table_name").orderBy("modified", "file_name", "path")
    numbered = store(
        routed.select("path", "file_name", "table_name", "modified")
        .join(columns.select("path").distinct(), "path", "left_semi")
        .withColumn("number", F.row_number().over(order))
        .withColumn("export", F.monotonically_increasing_id()), "snapshots"
    )
    name, value = F.col("column_name"), F.col("value")
    is_roster = F.col("table_name") == ROSTER_TABLE
    filled = (
        good.where(value.isNotNull())
        .select(F.col("file_name").alias("path"), "row_no", "col_no", "value")
        .join(columns, ["path", "col_no"], "left").join(numbered.select("path", "table_name", "export"), "path")
    )
    # Texts can't be gathered without sorting all rows, numbers can; so each state gets a number.
    is_state = F.coalesce(name == F.when(is_roster, "Contract_Status").otherwise("Current_Issuance_Status"), F.lit(False))
    in_state = filled.where(is_state).withColumn("state", F.trim(value))
    states = store(in_state.select("state").distinct().withColumn("state_no", F.monotonically_increasing_id()), "states")
    coded = in_state.join(states, "state").drop("state").unionByName(filled.where(~is_state), allowMissingColumns=True)
    people = coded.groupBy("export", "row_no").agg(
        F.max(F.when(name == F.when(is_roster, "ID").otherwise("Employee_ID"), normalize_key(value))).alias("emplid"),
        F.max(F.when(name == "Expire_Date", rules.parse_expiry(value))).alias("expiry"),
        (F.count_if(F.when(is_roster, name.isin(*ROSTER_COLUMNS)).otherwise(name.isNotNull())) > 0).alias("in_silver"),
        F.max("state_no").alias("state_no"),
    )
    rows = people.join(states, "state_no", "left").join(numbered.select("path", "export"), "export")
    return numbered.drop("export"), columns, store(rows.select("path", "emplid", "state", "expiry", "in_silver"), "rows")


def _appearances(snapshots: DataFrame, rows: DataFrame) -> DataFrame:
    """(table_name, emplid, number, states): each person's state in each snapshot that holds them."""
    # So many tasks that none sorts more than about FILE_ROWS rows, however well they compress.
    tasks = rows.count() // FILE_ROWS + 1
    return (
        rows.where(F.col("emplid").isNotNull())
        .join(snapshots.select("path", "table_name", "number"), "path")
        .repartition(tasks, "table_name", "emplid", "number")
        .groupBy("table_name", "emplid", "number")
        .agg(F.sort_array(F.collect_set("state")).alias("states"))
        .repartition(tasks, "table_name", "emplid")
    )


def export_health(snapshots: DataFrame, columns: DataFrame, rows: DataFrame) -> DataFrame:
    """Each snapshot's size, and how its people and columns differ from the one before."""
    person = Window.partitionBy("table_name", "emplid").orderBy("number")
    seen = _appearances(snapshots, rows).select(
        "table_name", "number",
        F.lag("number").over(person).eqNullSafe(F.col("number") - 1).alias("before"),
        F.lead("number").over(person).eqNullSafe(F.col("number") + 1).alias("after"),
    )
    people = seen.groupBy("table_name", "number").agg(
        F.count("*").alias("people"), F.count_if(~F.col("before")).alias("people_new"), F.count_if(~F.col("after")).alias("gone")
    )
    sizes = rows.groupBy("path").agg(F.count("*").alias("rows"))
    names = columns.groupBy("path").agg(F.sort_array(F.collect_list("column_name")).alias("names"))
    zero = F.lit(0).cast("long")
    order = Window.partitionBy("table_name").orderBy("number")
    compared = (
        snapshots.join(people, ["table_name", "number"], "left").join(sizes, "path", "left").join(names, "path", "left")
        .select(
            "path", "file_name", "table_name", "modified", "number", "names", F.coalesce("rows", zero).alias("rows"),
            F.coalesce("people", zero).alias("people"), F.coalesce("people_new", zero).alias("people_new"),
            F.coalesce("gone", zero).alias("gone"),
        )
        .withColumns({
            "previous_path": F.lag("path").over(order), "previous_rows": F.lag("rows").over(order),
            "people_lost": F.lag("gone").over(order), "old_names": F.lag("names").over(order),
        })
    )
    return compared.select(
        "path", "file_name", "table_name", "modified", "rows", "people", "previous_path", "previous_rows", "people_lost",
        F.when(F.col("number") > 1, F.col("people_new")).alias("people_new"),
        F.array_except("old_names", "names").alias("columns_lost"), F.array_except("names", "old_names").alias("columns_new"),
    )


def status_history(snapshots: DataFrame, rows: DataFrame) -> DataFrame:
    """A row for each run of successive snapshots that hold a person in the same state."""
    person = Window.partitionBy("table_name", "emplid").orderBy("number")
    same = (F.lag("number").over(person) == F.col("number") - 1) & (F.lag("states").over(person) == F.col("states"))
    runs = (
        _appearances(snapshots, rows)
        .withColumn("starts", F.when(F.coalesce(same, F.lit(False)), 0).otherwise(1))
        .withColumn("version", F.sum("starts").over(person).cast("int"))
        .groupBy("table_name", "emplid", "version")
        .agg(F.first("states").alias("states"), F.min("number").alias("first"), F.max("number").alias("last"))
    )
    times = snapshots.select("table_name", "number", "modified")
    return (
        runs.join(times.withColumnsRenamed({"number": "first", "modified": "valid_from"}), ["table_name", "first"])
        .withColumn("next", F.col("last") + 1)
        .join(times.withColumnsRenamed({"number": "next", "modified": "valid_to"}), ["table_name", "next"], "left")
        .select("table_name", "emplid", "version", "states", "valid_from", "valid_to")
    )


def status_trend(snapshots: DataFrame, rows: DataFrame, directory: DataFrame) -> DataFrame:
    """Gold rows and people per report day and overall status, as the daily run would have found them.

    A report day is a day on which an export came in, from the first roster on.
    Records are first counted per day, person and what the rules look at; the
    report's rows are then products of counts, so it is never built day by day.
    """
    dated = snapshots.withColumn("came", utc_date(F.col("modified")))
    first = dated.where(F.col("table_name") == ROSTER_TABLE).agg(F.min("came")).scalar()
    days = dated.select(F.col("came").alias("day")).distinct().where(F.col("day") >= first)
    # Tables times days, both few: which export each table held on each day.
    holding = (
        days.join(dated, F.col("came") <= F.col("day"))
        .groupBy("day", "table_name").agg(F.max_by("path", "number").alias("path"))
    )
    is_roster = F.col("table_name") == ROSTER_TABLE
    contract = rules.contract_status(F.col("state"), F.col("expiry"), F.col("day"))
    credential = rules.credential_status(F.col("state"))
    people = (
        rows.where("in_silver").join(F.broadcast(holding), "path")
        .where(is_roster | F.col("emplid").isNotNull())
        .groupBy("day", "emplid")
        .agg(
            *[F.count_if(is_roster & (contract == c)).alias(f"contracts_{c}") for c in ("Active", "Inactive")],
            *[F.count_if(~is_roster & (credential == c)).alias(f"cards_{c}") for c in CREDENTIAL_STATUSES],
        )
        .where("contracts_Active + contracts_Inactive > 0")
    )
    # The rules ask of a description only whether it is there and names a leave.
    leave = F.when(F.col("description").contains(rules.LEAVE_MARKERS[0]) | F.col("description").contains(rules.LEAVE_MARKERS[1]),
                   rules.LEAVE_MARKERS[0]).when(F.col("description").isNotNull(), "")
    # A person's accounts are a short list, of counts by the day they came; so they aren't repeated for each later day.
    accounts = (
        reconcile.keyed_directory(directory).where(F.col("emplid").isNotNull())
        .groupBy("emplid", F.col("AD_Account_Status").alias("account"), leave.alias("leave"), utc_date(F.col("ingest_date")).alias("came"))
        .agg(F.count("*").alias("n"))
        .groupBy("emplid").agg(F.collect_list(F.struct("account", "leave", "came", "n")).alias("accounts"))
    )
    counts = lambda kind, values: F.filter(
        F.array(*[F.struct(F.lit(v).alias("status"), F.col(f"{kind}_{v}").alias("n")) for v in values]), lambda c: c["n"] > 0
    )
    there = F.filter("accounts", lambda a: a["came"] <= F.col("day"))
    matched = (
        people.join(accounts, "emplid", "left")
        .select("day", "emplid", counts("cards", CREDENTIAL_STATUSES).alias("cards"), there.alias("accounts"),
                F.explode(counts("contracts", ("Active", "Inactive"))).alias("contract"))
        .select("day", "emplid", "contract", "accounts", F.explode_outer("cards").alias("card"))
        .select("day", "emplid", "contract", "card", F.explode_outer("accounts").alias("account"))
    )
    status = rules.overall_status(
        F.col("contract.status"), F.col("card.status"), F.col("account.account"), F.col("account.leave"),
        F.col("card").isNull().cast("int"), F.col("account").isNull().cast("int"),
    )
    one = F.lit(1)
    return (
        matched.groupBy("day", "emplid", status.alias("Overall_Status"))
        .agg(F.sum(F.col("contract.n") * F.coalesce("card.n", one) * F.coalesce("account.n", one)).alias("rows"))
        .groupBy("day", "Overall_Status").agg(F.sum("rows").alias("rows"), F.count("emplid").alias("people"))
    )
