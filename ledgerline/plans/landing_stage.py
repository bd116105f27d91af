"""Convert landing folders of JSON sales files into Avro staging files.

For each requested folder ``landing/sales/<outlet>/<day>`` the selected
``*.json`` files (see :mod:`ledgerline.operators.landing`) are checked
against the four-field sales schema.  A folder without faults gets one Avro
file per selected file at ``<stage_root>/<folder>/<staged_name>``, holding
that file's records; a ``[]`` file gives an Avro file with no records.  A
folder with a fault writes nothing and keeps what it had; folders not
requested are never touched.

All records are written by one Spark job into a new hidden folder under the
staging root, one partition per source file, then tasks move each file
onto its staged name, replacing the old one.

A manifest under the staging root (see :mod:`ledgerline.plans.run_log`) records which files each
staging of a folder consists of. Readers take the newest record, so a file whose source has gone since
doesn't count any more, whichever run staged it. Only a :class:`FolderStage` that wrote such a file
itself, earlier in the same run, also deletes it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.json_records import SALE_AVRO_SCHEMA, STRING_FIELDS, invalid_elements, json_array, sale_columns
from ledgerline.operators import landing as ld
from ledgerline.plans import run_log
from ledgerline.plans.staging import AVRO_FORMAT
from ledgerline.session import checkpoint_root
from ledgerline.sources.files import full_path, move_files, remove_own_files, remove_own_folder, written_files

REPORT_COLUMNS = ["folder", "file_name", "staged_name", "records", "outcome"]
#: A folder left without files has one row, whose staged_name is NULL.
MANIFEST_SCHEMA = "folder string, staged_name string, records bigint"
SALE_SCHEMA = "client string, purchase_date string, product string, price int"


def folder_frame(spark: SparkSession, folders: list[str] | DataFrame | None) -> DataFrame | None:
    """A one-column ``folder`` DataFrame from a list of folder paths (None means all folders)."""
    if folders is None or isinstance(folders, DataFrame):
        return folders
    return spark.createDataFrame([(f.rstrip("/"),) for f in folders], "folder string")


def stage_report(files: DataFrame, folders: DataFrame | None = None) -> DataFrame:
    """(folder, file_name, staged_name, records, outcome) for every selected file of the folders.

    Every file is parsed once, where it is read, to a count of records and of invalid ones;
    only these counts are brought together by folder.
    """
    parsed = ld.selected_files(files, folders).select("folder", "file_name", "staged_name", json_array("content").alias("elements"))
    counts = parsed.select("folder", "file_name", "staged_name", F.array_size("elements").alias("n"), invalid_elements("elements").alias("invalid"))
    passes = F.coalesce(F.col("n").isNotNull() & (F.col("invalid") == 0), F.lit(False))
    ok = F.min(passes).over(Window.partitionBy("folder"))
    return (counts.withColumn("ok", ok)
            .select("folder", "file_name", "staged_name", F.when(F.col("ok"), F.col("n")).cast("bigint").alias("records"),
                    F.when(F.col("ok"), F.lit("ok")).otherwise(F.lit("failed")).alias("outcome")))


def _manifest(spark: SparkSession, root: str) -> DataFrame:
    return run_log.entries(spark, f"{root.rstrip('/')}/_manifest", MANIFEST_SCHEMA)


def current_files(spark: SparkSession, stage_root: str) -> DataFrame:
    """(folder, staged_name, records) of what each folder's last staging consists of."""
    return run_log.newest(_manifest(spark, stage_root), "folder").where(F.col("staged_name").isNotNull())


class FolderStage:
    """A staging root that one run converts landing folders into, once or repeatedly.

    It remembers its stagings.  When a requested folder no longer has the source of a file
    that it staged and holds no fault, the staged file is deleted; a folder left without
    selected files therefore ends up empty.
    """

    def __init__(self, stage_root: str, codec: str = "snappy"):
        self.root = stage_root.rstrip("/")
        self.codec = codec
        self._runs: list[int] = []

    def stage(self, files: DataFrame, folders: list[str] | DataFrame | None = None) -> DataFrame:
        """Stage the requested folders' JSON files as Avro; one report row per selected file."""
        spark = files.sparkSession
        checkpoint_root(spark)
        folders = folder_frame(spark, folders)
        report = stage_report(files, folders).checkpoint(eager=True)
        staged = report.where(F.col("outcome") == "ok").select("folder", "file_name", "staged_name", "records")
        filled, empty = staged.agg(F.count_if(F.col("records") > 0), F.count_if(F.col("records") == 0)).first()
        if filled or empty:
            self._write(files, folders, staged, filled > 0, empty > 0)
        held = current_files(spark, self.root).select("folder").distinct()
        asked = held if folders is None else held.join(folders.select("folder"), "folder", "left_semi")
        emptied = asked.join(report.select("folder"), "folder", "left_anti").select(
            "folder", F.lit(None).cast("string").alias("staged_name"), F.lit(0).cast("bigint").alias("records"))
        run = run_log.append(staged.select("folder", "staged_name", "records").unionByName(emptied), f"{self.root}/_manifest")
        self._remove_gone(spark)
        self._runs.append(run)
        return report.select(*REPORT_COLUMNS)

    def _write(self, files: DataFrame, folders: DataFrame | None, staged: DataFrame, filled: bool, empty: bool) -> None:
        """Write one Avro file per row of ``staged`` and move each onto its name."""
        spark = files.sparkSession
        root = full_path(spark, self.root)
        scratch = f"{root}/_staging-{uuid.uuid4().hex}"
        file_id = F.sha1(F.concat_ws("/", "folder", "file_name")).alias("file_id")
        target = F.concat_ws("/", F.lit(root), "folder", "staged_name").alias("target")

        def write(rows: DataFrame, path: str, *partitions: str) -> None:
            (rows.write.format(AVRO_FORMAT).option("avroSchema", SALE_AVRO_SCHEMA).option("compression", self.codec)
             .option("maxRecordsPerFile", "0").partitionBy(*partitions).save(path))

        if filled:
            rows = (ld.file_elements(files, folders).join(staged.select("folder", "file_name"), ["folder", "file_name"], "left_semi")
                    .select(file_id, *sale_columns(F.col("value"))))
            write(rows.repartition("file_id"), f"{scratch}/files", "file_id")
            written = written_files(spark, f"{scratch}/files", "file_id string").withColumnRenamed("path", "source")
            move_files(staged.select(file_id, target).join(written, "file_id").select("source", "target", F.lit(False).alias("keep")))
        if empty:
            write(spark.createDataFrame([], SALE_SCHEMA).coalesce(1), f"{scratch}/empty")
            source = written_files(spark, f"{scratch}/empty").first()["path"]
            move_files(staged.where("records = 0").select(F.lit(source).alias("source"), target, F.lit(True).alias("keep")))
        remove_own_folder(spark, scratch)

    def _remove_gone(self, spark: SparkSession) -> None:
        """Delete what earlier stagings of this run wrote and no folder consists of any more."""
        if not self._runs:
            return
        made = _manifest(spark, self.root).where(F.col("run").isin(self._runs) & F.col("staged_name").isNotNull())
        gone = made.select("folder", "staged_name").distinct().join(current_files(spark, self.root), ["folder", "staged_name"], "left_anti")
        remove_own_files(gone.select(F.concat_ws("/", F.lit(full_path(spark, self.root)), "folder", "staged_name").alias("target")))


def stage_avro(files: DataFrame, stage_root: str, folders: list[str] | DataFrame | None = None,
               codec: str = "snappy") -> DataFrame:
    """Stage the requested folders once; see :meth:`FolderStage.stage`."""
    return FolderStage(stage_root, codec).stage(files, folders)


def read_staged_folders(spark: SparkSession, stage_root: str) -> DataFrame:
    """(path, folder, staged_name, client, purchase_date, product, price) of every record staged at present."""
    parts = F.split(F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B"))), "/")
    rows = (spark.read.format(AVRO_FORMAT).schema(SALE_SCHEMA).option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.avro").load(stage_root).select(F.col("_metadata.file_path").alias("path"), *STRING_FIELDS, "price")
            .select("path", F.array_join(F.slice(parts, -5, 4), "/").alias("folder"), F.element_at(parts, -1).alias("staged_name"),
                    *STRING_FIELDS, "price"))
    return rows.join(current_files(spark, stage_root).select("folder", "staged_name"), ["folder", "staged_name"], "left_semi")


def staged_files(spark: SparkSession, stage_root: str) -> DataFrame:
    """(folder, staged_name, records) of every Avro file staged at present, as counted in the files themselves."""
    current = current_files(spark, stage_root).select("folder", "staged_name")
    if current.isEmpty():
        return current.withColumn("records", F.lit(0).cast("bigint"))
    counts = read_staged_folders(spark, stage_root).groupBy("folder", "staged_name").agg(F.count("*").alias("records"))
    return current.join(counts, ["folder", "staged_name"], "left").select("folder", "staged_name", F.coalesce("records", F.lit(0)).alias("records"))


# The conversion stated in SQL over the file table: folder faults and records per file.
STAGE_AVRO_SQL = "WITH sel AS (" + ld.SELECTED_FILES_SQL + """),
arr AS (SELECT *, json_valid(content) AND json_type(content) = 'ARRAY' AS is_array FROM sel),
e AS (SELECT folder, file_name, unnest(json_extract(content, '$[*]')) AS e FROM arr WHERE is_array),
bad AS (
  SELECT folder, count(*) AS faults FROM e
  WHERE NOT coalesce(json_type(e) = 'OBJECT'
    AND json_type(e, '$.client') = 'VARCHAR' AND json_type(e, '$.purchase_date') = 'VARCHAR'
    AND json_type(e, '$.product') = 'VARCHAR' AND json_type(e, '$.price') IN ('BIGINT', 'UBIGINT')
    AND CAST(json_extract(e, '$.price') AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false)
  GROUP BY folder
  UNION ALL
  SELECT folder, count(*) FROM arr WHERE NOT is_array GROUP BY folder),
folders AS (SELECT folder, coalesce(sum(faults), 0) AS faults FROM (SELECT DISTINCT folder FROM sel)
            LEFT JOIN bad USING (folder) GROUP BY folder)
SELECT a.folder, a.file_name, a.staged_name,
       CASE WHEN f.faults = 0 THEN CAST(json_array_length(a.content) AS BIGINT) END AS records,
       CASE WHEN f.faults = 0 THEN 'ok' ELSE 'failed' END AS outcome
FROM arr a JOIN folders f USING (folder)
"""

CONVERTED_FILES_SQL = ld.CONVERTED_FILES_SQL
