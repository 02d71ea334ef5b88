"""A folder tree of JSON documents as a delivery log.

Data published as files - ``<root>/<dataset>/country/<c>/state/<state>/
<year>/<quarter>.json`` - is read once, written to a run folder as a delivery log
and read back from there: one delivery per file, ``path`` relative to
the root, ``received_at`` the file's modification time and ``file_id`` a hash
of the path.  Everything that loads the log (current files, validity,
quarantine, flattening, full load, upserts) then works on a tree unchanged.

A tree in a folder that all machines mount (``file:``) is listed and read by Spark
tasks, many folders each, so neither file names nor a task per few files reach
Spark's driver.

Other file systems are read with Spark's ``binaryFile`` source, which lists them on
Spark's driver.  Spark's file sources skip
files and folders whose names start with ``_`` or ``.``: such folders are looked
up and listed besides, and such files get copies with other names, which are read
in their place.  Zero-byte files yield no row either; they are added from the
listing with an empty body and the epoch as their time.

Zero-byte files are reported as ``empty``.  A missing root or dataset folder is reported
and the others are read.
"""

from __future__ import annotations

import logging
import os
import re
from collections.abc import Callable, Iterator
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.schemas import DATASET_OF_TABLE, FEED_SCHEMA
from paylens.session import hadoop_fs, path_exists, run_folder
from paylens.sinks import write_parquet
from paylens.sources.feed import read_feed

log = logging.getLogger(__name__)

#: Year folders with a skipped name somewhere below their dataset.
HIDDEN_FOLDERS = ("country/[_.]*/state/*/*", "country/*/state/[_.]*/*", "country/*/state/*/[_.]*")
HIDDEN_FILES = "country/*/state/*/*/[_.]*.json"
#: Levels of folders from the root to the datasets, and from there to the states or years.
DATASET_LEVELS, STATE_LEVELS = 3, 4
FOLDERS_PER_TASK = 500
FILES_PER_TASK = 10_000
BATCH_BYTES = 16 << 20


def _walker(root: bytes) -> Callable[..., Iterator[bytes]]:
    """A function for tasks, which need not have this package installed."""

    def walk(path: bytes, levels: int | None = None) -> Iterator[bytes]:
        """The ``*.json`` files below ``path``, relative to ``root``.  Folders ``levels``
        below it are not entered but returned in their files' place.  Names are bytes, as
        file systems allow names that are not UTF-8."""
        if levels == 0 or not os.path.isdir(os.path.join(root, path)):
            yield path
            return
        with os.scandir(os.path.join(root, path)) as entries:
            for entry in entries:
                if entry.is_dir():
                    yield from walk(os.path.join(path, entry.name), levels and levels - 1)
                elif entry.name.endswith(b".json") and entry.is_file():
                    yield os.path.join(path, entry.name)

    return walk


def _expand(root: bytes, levels: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    walk = _walker(root)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                yield pa.RecordBatch.from_pydict({"path": pa.array(walk(path, levels), pa.binary())})

    return run


def _read(root: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    walk = _walker(root)
    types = {"path": pa.string(), "modified": pa.int64(), "body": pa.binary()}

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types.values())], list(types))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for path in (file for folder in batch["path"].to_pylist() for file in walk(folder)):
                with open(os.path.join(root, path), "rb") as file:
                    modified = os.fstat(file.fileno()).st_mtime_ns // 1000
                    rows.append((path.decode("utf-8", "backslashreplace"), modified, file.read()))
                size += len(rows[-1][2])
                if size >= BATCH_BYTES or len(rows) >= FILES_PER_TASK:
                    yield packed(rows)
                    rows, size = [], 0
        if rows:
            yield packed(rows)

    return run


def _mounted_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path, received_at, body`` of every file of a tree that all machines mount."""
    root, cores = os.fsencode(folder), spark.sparkContext.defaultParallelism
    top = spark.createDataFrame([(b"",)], "path binary")
    datasets = top.mapInArrow(_expand(root, DATASET_LEVELS), "path binary")
    folders = datasets.repartition(cores, "path").mapInArrow(_expand(root, STATE_LEVELS), "path binary")
    tasks = max(cores, folders.count() // FOLDERS_PER_TASK + 1)
    files = folders.repartition(tasks, "path").mapInArrow(_read(root), "path string, modified long, body binary")
    return files.select("path", F.timestamp_micros("modified").alias("received_at"), "body")


def _binary_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json")
        .load(paths)
    )


def _matching(spark: SparkSession, patterns: list[str]) -> list:
    """What the file system has under any of the patterns, each once."""
    found = {}
    for pattern in patterns:
        fs, path = hadoop_fs(spark, pattern)
        found.update((status.getPath().toString(), status) for status in fs.globStatus(path) or [])
    return [found[name] for name in sorted(found)]


def _copy_hidden(spark: SparkSession, patterns: list[str], folder: str) -> list[tuple[str, str]]:
    """Copy files whose names start with ``_`` or ``.`` to ``folder`` under numbers
    for names; returns pairs of copy and original path."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    copied = []
    for status in _matching(spark, patterns):
        if status.isFile():
            source, (target, copy) = status.getPath(), hadoop_fs(spark, f"{folder}/{len(copied)}.json")
            jvm.org.apache.hadoop.fs.FileUtil.copy(source.getFileSystem(conf), source, target, copy, False, conf)
            copied.append((copy.getName(), source.toUri().getPath()))
    return copied


def _source_files(spark: SparkSession, root: str, datasets: list[str]) -> DataFrame:
    """``path, received_at, body`` of every file of a tree that only Spark's readers open."""
    fs, jroot = hadoop_fs(spark, root)
    hidden = _matching(spark, [f"{d}/{pattern}" for d in datasets for pattern in HIDDEN_FOLDERS])
    # Spark reads paths as patterns, so their special signs are escaped.
    folders = [re.sub(r"([\\{}\[\]*?])", r"\\\1", status.getPath().toString()) for status in hidden if status.isDirectory()]
    skip = len(fs.makeQualified(jroot).toUri().getPath().rstrip("/")) + 1
    prefix = fs.makeQualified(jroot).toString().rstrip("/") + "/"
    files = _binary_files(spark, [root, *folders])
    columns = F.col("modificationTime").alias("received_at"), F.col("content").alias("body")
    urls = files.inputFiles()
    # The source makes a task of every few files.
    files = files.coalesce(max(spark.sparkContext.defaultParallelism, len(urls) // FILES_PER_TASK + 1))
    found = files.select(F.substring("path", len(prefix) + 1, 1 << 30).alias("path"), *columns)
    # The listing has URLs; the source's own paths are not encoded.
    listed = [unquote(urlsplit(url).path)[skip:] for url in urls]

    folder = run_folder(spark, "hidden-files")
    copied = _copy_hidden(spark, [f"{d}/{HIDDEN_FILES}" for d in datasets], folder)
    if copied:
        names = spark.createDataFrame([(copy, path[skip:]) for copy, path in copied], "copy string, original string")
        copies = _binary_files(spark, [folder]).withColumn("copy", F.element_at(F.split("path", "/"), -1))
        found = found.unionByName(copies.join(names, "copy").select(F.col("original").alias("path"), *columns))
        listed += [path[skip:] for _, path in copied]
    empty = (
        spark.createDataFrame([(path,) for path in listed], "path string")
        .join(found.select("path"), "path", "left_anti")
        .select("path", F.timestamp_seconds(F.lit(0)).alias("received_at"), F.lit(b"").alias("body"))
    )
    return found.unionByName(empty)


def read_json_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every ``*.json`` file below ``root`` as a delivery log: ``file_id, path,
    received_at, body`` and ``log_row``."""
    fs, jroot = hadoop_fs(spark, root)
    if not fs.exists(jroot):
        log.warning("JSON tree not found, reading nothing: %s", root)
        return spark.createDataFrame([], FEED_SCHEMA)
    datasets = []
    for dataset in sorted(set(DATASET_OF_TABLE.values())):
        if path_exists(spark, f"{root.rstrip('/')}/{dataset}"):
            datasets.append(f"{root.rstrip('/')}/{dataset}")
        else:
            log.warning("no folder of dataset %s in %s; reading the others", dataset, root)

    uri = fs.makeQualified(jroot).toUri()
    mounted = uri.getScheme() == "file"
    files = _mounted_files(spark, uri.getPath()) if mounted else _source_files(spark, root, datasets)
    folder = run_folder(spark, "tree-log")
    write_parquet(files.select(F.xxhash64("path").alias("file_id"), "path", "received_at", "body"), f"{folder}/feed_files.parquet")
    return read_feed(spark, folder)
