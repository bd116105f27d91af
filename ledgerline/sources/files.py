"""File-system helpers: listings by Hadoop's FileSystem API or Spark, and files moved by Spark tasks.

Tasks reach the files through pyarrow, which knows local, HDFS, S3, GCS and Azure addresses.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def day_folders(spark: SparkSession, root: str, start: dt.date | None, end: dt.date | None, above: str = "") -> list[str]:
    """Path patterns of the ``ds=<yyyy-mm-dd>`` folders in ``root`` for days in ``[start, end)``; none if there are none.

    A reader given only these lists no other day's files. ``above`` is the pattern of folders
    between ``root`` and the days, such as ``feed=*/``.
    """
    base, first, last = root.rstrip("/"), str(start or ""), str(end or "9999-99-99")
    if start is None and end is None:
        top = f"{base}/{above or 'ds=*'}".rstrip("/")
        fs, folders = _fs_path(spark, top)
        return [top] if fs.globStatus(folders) else []
    fs, folders = _fs_path(spark, f"{base}/{above}ds=*")
    found = fs.globStatus(folders) or []
    days = {s.getPath().getName() for s in found}
    return [f"{base}/{above}{day}" for day in sorted(days) if first <= day[3:] < last]


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Delete a scratch folder that the calling job created in the same run."""
    fs, p = _fs_path(spark, folder)
    fs.delete(p, True)


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of its file system, as tasks need it."""
    fs, p = _fs_path(spark, path)
    return fs.makeQualified(p).toString()


def written_files(spark: SparkSession, root: str, schema: str = "") -> DataFrame:
    """(path, <partition columns>) of every data file under ``root``, listed by Spark.

    ``schema`` names the partition columns, e.g. ``"feed string, ds date"``. The ``binaryFile`` reader
    lists folders in parallel and, with only the path selected, never reads file contents.
    """
    columns = [c.strip().split(" ")[0] for c in schema.split(",") if c]
    known = "path string, modificationTime timestamp, length bigint, content binary"
    return spark.read.format("binaryFile").schema(", ".join(filter(None, [known, schema]))).load(root).select("path", *columns)


def _place(path: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system of a path as Hadoop writes it, ``file:/a b`` for one, and the path on it."""
    from pyarrow import fs
    scheme, host, name = re.fullmatch(r"(?:([a-z][\w+.-]*):)?(?://([^/]*))?(/.*)", path, re.DOTALL).groups(default="")
    return fs.FileSystem.from_uri(f"{scheme or 'file'}://{host}{quote(name)}")


def _checksum(path: str) -> str:
    """Where Hadoop keeps the checksum of a local file."""
    folder, name = posixpath.split(path)
    return f"{folder}/.{name}.crc"


def _replace(store: pa.fs.FileSystem, source: str, target: str) -> None:
    """Move a file onto another."""
    try:
        store.move(source, target)
    except OSError:  # some stores don't move onto a file
        store.delete_file(target)
        store.move(source, target)


def _drop_checksum(store: pa.fs.FileSystem, target: str) -> None:
    """Delete the checksum of a local file that is about to be replaced by one without."""
    from pyarrow import fs
    if isinstance(store, fs.LocalFileSystem) and store.get_file_info(_checksum(target)).type == fs.FileType.File:
        store.delete_file(_checksum(target))


def _move(row: dict) -> None:
    """Put one file in its place. If an earlier attempt has done it, nothing is left to do."""
    from pyarrow import fs
    store, source = _place(row["source"])
    target = _place(row["target"])[1]
    held = store.get_file_info(source).type == fs.FileType.File
    if not held:
        if store.get_file_info(target).type != fs.FileType.File:
            raise FileNotFoundError(f"neither {source} nor {target} exists")
        return
    store.create_dir(posixpath.dirname(target), recursive=True)
    pairs = [(source, target)]
    if isinstance(store, fs.LocalFileSystem) and store.get_file_info(_checksum(source)).type == fs.FileType.File:
        pairs.insert(0, (_checksum(source), _checksum(target)))
    else:
        _drop_checksum(store, target)
    for a, b in pairs:
        if row["keep"]:
            store.copy_file(a, b)
        else:
            _replace(store, a, b)


def write_texts(lines: DataFrame) -> int:
    """Write each ``text`` as a line of the file ``target``, a full path, replacing a file there. Returns the number of files.

    The lines of a file must follow each other in one partition. Tasks write the files themselves, since
    Spark's writers take many times as long for a small file. A file gets its name once it is
    whole, so a task that is run again does no harm.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch["target"].to_pylist(), batch["text"].to_pylist()))
        folders, files = set(), 0
        for target, group in groupby(rows, itemgetter(0)):
            store, path = _place(target)
            folder, name = posixpath.split(path)
            if folder not in folders:
                store.create_dir(folder, recursive=True)
                folders.add(folder)
            part = f"{folder}/.{name}.{uuid.uuid4().hex}"
            with store.open_output_stream(part, buffer_size=1 << 16) as out:
                for _, text in group:
                    out.write(f"{text}\n".encode())
            _drop_checksum(store, path)
            _replace(store, part, path)
            files += 1
        yield pa.RecordBatch.from_pydict({"done": [files]})

    return lines.select("target", "text").mapInArrow(run, "done long").agg(F.sum("done")).first()[0] or 0


def _delete(row: dict) -> None:
    from pyarrow import fs
    store, path = _place(row["target"])
    for name in (path, _checksum(path)):
        if store.get_file_info(name).type == fs.FileType.File:
            store.delete_file(name)


def _each(files: DataFrame, act: Callable[[dict], None]) -> int:
    """Let Spark tasks ``act`` on each row; only their number reaches the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                act(row)
            yield pa.RecordBatch.from_pydict({"done": [len(batch)]})

    spread = files.repartition(files.sparkSession.sparkContext.defaultParallelism, "target")
    return spread.mapInArrow(run, "done long").agg(F.sum("done")).first()[0] or 0


def move_files(files: DataFrame) -> int:
    """Move each ``source`` onto its ``target``, replacing a file there; copy it where ``keep`` is true.

    Both are full paths on one file system, and each target comes once. A task that is run again
    leaves what is in place. Returns the number of files.
    """
    return _each(files.select("source", "target", "keep"), _move)


def remove_own_files(files: DataFrame) -> int:
    """Delete each ``target``, a file that the calling job wrote in the same run. Returns their number."""
    return _each(files.select("target"), _delete)
