"""Stage landing folders as their files arrive, re-staging a folder when a late file lands.

Landing file rows ``(path, modified_at, length, content)`` arrive as a
stream.  Each micro-batch (``foreachBatch``) stores its rows in a seen-files
table partitioned by the folder's day and the batch id, then re-stages every
folder that received a selected ``*.json`` file, from all of that folder's
selected files seen so far, with the rules of
:func:`ledgerline.plans.landing_stage.stage_avro`: a folder with a fault keeps
its old staged files.  The batch's report rows are logged under its batch
id; the current report holds, per folder, the rows of its latest staging.

Staging replaces whole files and the state writes are keyed by batch id, so
a batch replayed after a restart rewrites exactly what its first attempt
wrote: nothing is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators import landing as ld
from ledgerline.plans import landing_stage as ls
from ledgerline.sources.files import path_exists

FILE_SCHEMA = "path string, modified_at timestamp_ntz, length bigint, content string"
REPORT_LOG_SCHEMA = "folder string, file_name string, staged_name string, records bigint, outcome string, batch_id bigint"


def state_paths(state_root: str) -> tuple[str, str]:
    base = state_root.rstrip("/")
    return f"{base}/files", f"{base}/report"


def _day(path: F.Column) -> F.Column:
    return F.try_element_at(F.split(path, "/"), F.lit(4))


def process_batch(batch: DataFrame, batch_id: int, stage_root: str, state_root: str) -> None:
    """Store one micro-batch of landing files and re-stage the folders it touched."""
    spark = batch.sparkSession
    files_root, report_root = state_paths(state_root)
    rows = batch.select("path", "modified_at", "length", "content")
    (rows.withColumn("day", _day(F.col("path"))).withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day", "batch_id").parquet(files_root))
    touched = ld.selected_files(rows).select("folder").distinct().checkpoint(eager=True)
    # Days of the touched folders: a short list that prunes the seen-files table.
    days = [r[0] for r in touched.select(_day(F.col("folder"))).distinct().collect()]
    if not days:
        return
    seen = (spark.read.schema(FILE_SCHEMA + ", day string, batch_id bigint").parquet(files_root)
            .where(F.col("day").isin(days)).select("path", "modified_at", "length", "content"))
    report = ls.stage_avro(seen, stage_root, folders=touched)
    (report.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(report_root))


def start_landing_stage(files: DataFrame, stage_root: str, state_root: str, checkpoint_location: str,
                        available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start staging a streaming DataFrame of landing files; returns the running query."""
    writer = (files.writeStream.option("checkpointLocation", checkpoint_location)
              .foreachBatch(lambda df, i: process_batch(df, i, stage_root, state_root)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def read_landing_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of landing file rows from Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def current_report(spark: SparkSession, state_root: str) -> DataFrame:
    """Per folder, the report rows of its latest staging: one row per selected file."""
    report_root = state_paths(state_root)[1]
    if not path_exists(spark, report_root):
        return spark.createDataFrame([], REPORT_LOG_SCHEMA).drop("batch_id")
    log = spark.read.schema(REPORT_LOG_SCHEMA).parquet(report_root)
    latest = log.groupBy("folder").agg(F.max("batch_id").alias("batch_id"))
    return log.join(latest, ["folder", "batch_id"]).select(*ls.REPORT_COLUMNS)
