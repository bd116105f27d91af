"""Landing folders of daily JSON sales files.

Input is a file table ``(path, modified_at, length, content)`` - the shape of
Spark's ``binaryFile`` listing (see :mod:`ledgerline.sources.landing`) - with
paths ``landing/sales/<outlet>/<yyyy-mm-dd>/<name>``.

A folder is the first four ``/``-separated segments of a path; a file lies
in it when its path has exactly one more segment, so files of subfolders
such as ``archive/`` are never taken.  A conversion takes the files whose
name ends with ``.json`` (case-sensitive); ``readme.txt``, ``_SUCCESS`` and
``SALES_<ds>.JSON`` are left alone.  Each file row is handled inside the task
that reads it: its array is exploded there, so no file content is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.json_records import elements_with_texts, json_array, json_text, record_faults, sale_columns
from ledgerline.functions.paths import staged_name


def selected_files(files: DataFrame, folders: DataFrame | None = None) -> DataFrame:
    """(folder, file_name, staged_name, modified_at, content) of the files a conversion takes.

    ``folders``, when given, is a one-column DataFrame ``folder`` restricting
    the result to those folders.
    """
    parts = F.split(F.col("path"), "/")
    named = files.select(
        F.array_join(F.slice(parts, 1, 4), "/").alias("folder"),
        F.try_element_at(parts, F.lit(5)).alias("file_name"),
        F.size(parts).alias("depth"), "modified_at", "content")
    chosen = named.where((F.col("depth") == 5) & F.col("file_name").endswith(".json")).drop("depth")
    if folders is not None:
        chosen = chosen.join(folders.select("folder").distinct(), "folder", "left_semi")
    return chosen.select("folder", "file_name", staged_name(F.col("file_name")).alias("staged_name"),
                         "modified_at", "content")


def converted_files(files: DataFrame) -> DataFrame:
    """(folder, file_name, staged_name) for every file a conversion takes, '[]' files included."""
    return selected_files(files).select("folder", "file_name", "staged_name")


def file_elements(files: DataFrame, folders: DataFrame | None = None) -> DataFrame:
    """(folder, file_name, staged_name, content, pos, value) per array element of the selected files."""
    sel = selected_files(files, folders)
    return sel.select("folder", "file_name", "staged_name", "content",
                      F.posexplode(json_array("content")).alias("pos", "value"))


def json_folder_scan(files: DataFrame) -> DataFrame:
    """(folder, file_name, pos, record): every element of every selected JSON-array file, unchecked."""
    return file_elements(files).select("folder", "file_name", F.col("pos").cast("int"),
                                       json_text(F.col("value")).alias("record"))


def schema_faults(files: DataFrame, folders: DataFrame | None = None) -> DataFrame:
    """(folder, file_name, pos, field, fault) for every break of the four-field sales schema.

    A file whose content is not a JSON array gives one 'not_array' row; an
    element that is not an object gives 'not_object'; each of the four fields
    of an object can be 'missing', 'null', 'wrong_type' or 'out_of_range'.
    """
    sel = selected_files(files, folders)
    not_array = (sel.where(json_array("content").isNull())
                 .select("folder", "file_name", F.lit(None).cast("int").alias("pos"),
                         F.lit(None).cast("string").alias("field"), F.lit("not_array").alias("fault")))
    elems = sel.select("folder", "file_name", F.posexplode(elements_with_texts("content")).alias("pos", "e"))
    per_record = elems.select("folder", "file_name", F.col("pos").cast("int"),
                              F.explode(record_faults(F.col("e.value"), F.col("e.record"))).alias("f"))
    return not_array.unionByName(
        per_record.select("folder", "file_name", "pos", F.col("f.field").alias("field"),
                          F.col("f.fault").alias("fault")))


def folder_outcomes(files: DataFrame, folders: DataFrame | None = None) -> DataFrame:
    """(folder, faults): fault count per folder holding selected files; 0 means it passes."""
    sel = selected_files(files, folders).select("folder").distinct()
    counts = schema_faults(files, folders).groupBy("folder").agg(F.count("*").alias("faults"))
    return sel.join(counts, "folder", "left").select("folder", F.coalesce("faults", F.lit(0)).alias("faults"))


def typed_records(files: DataFrame, folders: DataFrame | None = None) -> DataFrame:
    """Typed four-field rows of every selected file of every folder without faults.

    ``ds`` is the folder's last segment read as a date.  The per-folder fault
    counts are small (one row per folder) and join back to the exploded
    elements; the planner broadcasts them when they fit.
    """
    passing = folder_outcomes(files, folders).where(F.col("faults") == 0).select("folder")
    elems = file_elements(files, folders).join(passing, "folder", "left_semi")
    return elems.select(
        "folder", F.to_date(F.element_at(F.split("folder", "/"), 4), "yyyy-MM-dd").alias("ds"),
        "file_name", F.col("pos").cast("int"), *sale_columns(F.col("value")))


# File selection stated in SQL over the file table.
SELECTED_FILES_SQL = """
WITH f AS (
  SELECT array_to_string(string_split(path, '/')[1:4], '/') AS folder, string_split(path, '/')[5] AS file_name,
         len(string_split(path, '/')) AS depth, content
  FROM landing_files)
SELECT folder, file_name, regexp_replace(file_name, '\\.json$', '.avro') AS staged_name, content
FROM f WHERE depth = 5 AND suffix(file_name, '.json')
"""

CONVERTED_FILES_SQL = "SELECT folder, file_name, staged_name FROM (" + SELECTED_FILES_SQL + ")"

# Every break of the four-field schema, stated in SQL; a price is an integer when its token is digits only.
_ELEMENTS_CTES = "WITH sel AS (" + SELECTED_FILES_SQL + """),
arr AS (SELECT *, coalesce(json_valid(content) AND json_type(content) = 'ARRAY', false) AS is_array FROM sel),
e AS (
  SELECT folder, file_name, content, pos, json_extract(content, '$[' || pos || ']') AS e
  FROM (SELECT *, unnest(range(CAST(json_array_length(content) AS BIGINT))) AS pos FROM arr WHERE is_array)),
f AS (
  SELECT folder, file_name, pos, e, field, json_type(e, '$.' || field) AS t,
         CAST(json_extract(e, '$.' || field) AS VARCHAR) AS token
  FROM e, (VALUES ('client'), ('purchase_date'), ('product'), ('price')) v(field)
  WHERE json_type(e) = 'OBJECT'),
faults AS (
  SELECT folder, file_name, CAST(NULL AS INTEGER) AS pos, CAST(NULL AS VARCHAR) AS field, 'not_array' AS fault
  FROM arr WHERE NOT is_array
  UNION ALL
  SELECT folder, file_name, CAST(pos AS INTEGER), NULL, 'not_object' FROM e WHERE json_type(e) <> 'OBJECT'
  UNION ALL
  SELECT folder, file_name, CAST(pos AS INTEGER), field,
         CASE WHEN t IS NULL THEN 'missing' WHEN t = 'NULL' THEN 'null'
              WHEN field <> 'price' AND t <> 'VARCHAR' THEN 'wrong_type'
              WHEN field = 'price' AND NOT regexp_full_match(token, '-?[0-9]+') THEN 'wrong_type'
              WHEN field = 'price' AND NOT coalesce(TRY_CAST(token AS HUGEINT)
                   BETWEEN -2147483648 AND 2147483647, false) THEN 'out_of_range' END
  FROM f)
"""

SCHEMA_CHECK_SQL = _ELEMENTS_CTES + "SELECT folder, file_name, pos, field, fault FROM faults WHERE fault IS NOT NULL"

TYPED_RECORDS_SQL = _ELEMENTS_CTES + """
SELECT e.folder, CAST(string_split(e.folder, '/')[4] AS DATE) AS ds, e.file_name, CAST(e.pos AS INTEGER) AS pos,
       json_extract_string(e.e, '$.client') AS client, json_extract_string(e.e, '$.purchase_date') AS purchase_date,
       json_extract_string(e.e, '$.product') AS product, CAST(json_extract(e.e, '$.price') AS INTEGER) AS price
FROM e
WHERE e.folder NOT IN (SELECT folder FROM faults WHERE fault IS NOT NULL)
"""
