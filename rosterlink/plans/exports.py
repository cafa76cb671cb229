"""Per-area review exports of the gold report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterlink.sources.csv_files import exact_csv

NO_AREA = "none"


def export_review_files(gold: DataFrame, out_dir: str) -> DataFrame:
    """Write Needs Review rows as CSV, one sub-folder `area=<mission_area>` per area.

    Files keep all gold columns (mission_area included; rows without a
    credential go to `area=none`).  The folder is replaced as a whole.  The
    returned counts are read back from what was written.
    """
    review = gold.where(F.col("Overall_Status") == "Needs Review")
    area = F.coalesce(F.col("mission_area"), F.lit(NO_AREA))
    # Every task writes the areas it has, so a large area is written by many.
    exact_csv(review.withColumn("area", area).write.mode("overwrite").partitionBy("area"), writing=True).csv(out_dir)
    written = exact_csv(gold.sparkSession.read.schema(gold.schema)).csv(out_dir)
    return written.groupBy("mission_area").agg(F.count(F.lit(1)).alias("rows"))


def read_area(spark, out_dir: str, area: str | None, schema: StructType) -> DataFrame:
    """One area's export, with the schema of the report it was written from."""
    return exact_csv(spark.read.schema(schema)).csv(f"{out_dir.rstrip('/')}/area={area or NO_AREA}")
