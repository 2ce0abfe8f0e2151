"""Fingerprinting source files: inventory, SHA-256 digests, dataset version.

Files are read with Spark's ``binaryFile`` source, so every file is hashed
inside a task (``sha2`` runs in the JVM) and only one short row per file
reaches the driver-side plan. A source may be a folder of part files; their
digests are folded into one per source. The version folds the sources'
digests in name order, so sizes, times and the folder's place never change
it while any changed byte does.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.columns import iso_utc
from churnlens.spec import DEFAULT_SPEC, DatasetSpec

FILE_STRUCT = "name string, relative_path string, size_bytes bigint, modified_at_utc string, sha256 string"


def declared_paths(folder: str, spec: DatasetSpec = DEFAULT_SPEC) -> list[str]:
    return [folder.rstrip("/") + "/" + name for name in sorted(spec.source_files)]


EMPTY_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"  # SHA-256 of no bytes


def declared_sources(folder: str, spec: DatasetSpec = DEFAULT_SPEC) -> dict[str, str]:
    """Name and path of every declared source."""
    return {path.rsplit("/", 1)[1]: path for path in declared_paths(folder, spec)}


def data_files(spark: SparkSession, sources: dict[str, str]) -> DataFrame:
    """name, path, relative_path, size_bytes and modified (timestamp) of every data file.

    A source is one file, whose relative path is empty, or a folder. A folder's
    data files are all files in it and its subfolders, empty ones included,
    but for files and subfolders whose names begin with '_' or '.'. A missing
    source raises. Only file status is read, by the cluster's file system
    client; Spark's own file sources would skip empty files.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    rows = []

    def add(name: str, fs, status, relative: str) -> None:
        if status.isDirectory():
            for child in fs.listStatus(status.getPath()):
                own = child.getPath().getName()
                if own[0] not in "_.":
                    add(name, fs, child, f"{relative}/{own}" if relative else own)
        else:
            rows.append((name, status.getPath().toString(), relative, int(status.getLen()), int(status.getModificationTime())))

    for name, path in sources.items():
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = jpath.getFileSystem(conf)
        add(name, fs, fs.getFileStatus(jpath), "")
    df = spark.createDataFrame(rows, "name string, path string, relative_path string, size_bytes bigint, modified_ms bigint")
    return df.select("name", "path", "relative_path", "size_bytes", F.timestamp_millis("modified_ms").alias("modified"))


def hashed_files(spark: SparkSession, sources: dict[str, str]) -> DataFrame:
    """``data_files`` with the sha256 of each file's bytes, hashed inside the tasks that read them."""
    listed = data_files(spark, sources)
    filled = [r["path"] for r in listed.where("size_bytes > 0").select("path").collect()]
    if not filled:
        return listed.withColumn("sha256", F.lit(EMPTY_SHA256))
    content = spark.read.format("binaryFile").load(filled)
    hashed = content.select("path", F.sha2(F.col("content"), 256).alias("sha256"))
    sha = F.when(F.col("size_bytes") == 0, F.lit(EMPTY_SHA256)).otherwise(F.col("sha256"))
    return listed.join(hashed, "path", "left").select(*listed.columns, sha.alias("sha256"))


def source_digests(hashed: DataFrame) -> DataFrame:
    """name, n_files, size_bytes, modified and sha256 of every source.

    A single file keeps the digest of its bytes. A folder's digest is that of
    its files' relative paths, each followed by the file's digest, in code
    point order of the paths; so it changes with any change to a data file.
    """
    pairs = F.array_sort(F.collect_list(F.struct("relative_path", "sha256")))
    joined = F.array_join(F.transform(pairs, lambda p: F.concat(p["relative_path"], p["sha256"])), "")
    return hashed.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("size_bytes").alias("size_bytes"),
        F.max("modified").alias("modified"),
        F.when(F.max("relative_path") == "", F.max("sha256")).otherwise(F.sha2(joined.cast("binary"), 256)).alias("sha256"),
    )


def _with_relative_path(sources: DataFrame, folder: str) -> DataFrame:
    base = os.path.basename(folder.rstrip("/"))
    return sources.withColumn("relative_path", F.concat(F.lit(base + "/"), "name"))


def _digests(spark: SparkSession, folder: str, spec: DatasetSpec) -> DataFrame:
    """name, relative_path, size_bytes, modified and sha256 of each declared source."""
    found = source_digests(hashed_files(spark, declared_sources(folder, spec)))
    return _with_relative_path(found, folder).select("name", "relative_path", "size_bytes", "modified", "sha256")


def file_inventory(spark: SparkSession, folder: str, spec: DatasetSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per declared source: name, relative_path, size_bytes, modified_at_utc.

    A folder counts with its data files' total size and latest change.
    """
    found = data_files(spark, declared_sources(folder, spec)).groupBy("name").agg(
        F.sum("size_bytes").alias("size_bytes"), F.max("modified").alias("modified")
    )
    return _with_relative_path(found, folder).select(
        "name", "relative_path", "size_bytes", iso_utc(F.col("modified")).alias("modified_at_utc")
    )


def file_checksums(spark: SparkSession, folder: str, spec: DatasetSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per declared source: name and the lower-case hex SHA-256 of its bytes."""
    return _digests(spark, folder, spec).select("name", "sha256")


def fold_version(digests: DataFrame) -> DataFrame:
    """One row: n_files and the SHA-256 of name + digest concatenated in name order.

    The fold gathers one short (name, digest) pair per file; its size is
    bounded by the number of declared files.
    """
    pairs = F.array_sort(F.collect_list(F.struct(F.col("name"), F.col("sha256"))))
    text = F.array_join(F.transform(pairs, lambda p: F.concat(p["name"], p["sha256"])), "")
    return digests.agg(
        F.count(F.lit(1)).cast("int").alias("n_files"),
        F.sha2(F.encode(text, "UTF-8"), 256).alias("dataset_version"),
    )


def dataset_version(spark: SparkSession, folder: str, spec: DatasetSpec = DEFAULT_SPEC) -> DataFrame:
    return fold_version(file_checksums(spark, folder, spec))


def manifest(spark: SparkSession, folder: str, spec: DatasetSpec = DEFAULT_SPEC) -> DataFrame:
    """One row: dataset_name, dataset_version, created_at_utc and the file records in name order."""
    files = _digests(spark, folder, spec).select(
        "name", "relative_path", "size_bytes", iso_utc(F.col("modified")).alias("modified_at_utc"), "sha256"
    )
    records = F.array_sort(F.collect_list(F.struct(*(F.col(c) for c in files.columns))))
    pairs = F.transform(records, lambda r: F.concat(r["name"], r["sha256"]))
    return files.agg(
        F.lit(spec.name).alias("dataset_name"),
        F.sha2(F.encode(F.array_join(pairs, ""), "UTF-8"), 256).alias("dataset_version"),
        iso_utc(F.current_timestamp()).alias("created_at_utc"),
        records.cast(f"array<struct<{FILE_STRUCT.replace(' string', ':string').replace(' bigint', ':bigint')}>>")
        .alias("files"),
    )


def write_manifest(df: DataFrame, path: str) -> str:
    """Write the one-row manifest as UTF-8 JSON with keys in sorted order.

    Spark writes struct fields in declared order, so the record is rebuilt
    with its keys sorted at every level. Parent folders are created by the
    writer. Returns the folder written.
    """
    file_keys = sorted(["name", "relative_path", "size_bytes", "modified_at_utc", "sha256"])
    sorted_files = F.transform(F.col("files"), lambda r: F.struct(*(r[k].alias(k) for k in file_keys)))
    top = {
        "created_at_utc": F.col("created_at_utc"),
        "dataset_name": F.col("dataset_name"),
        "dataset_version": F.col("dataset_version"),
        "files": sorted_files,
    }
    out = df.select(*(expr.alias(k) for k, expr in sorted(top.items())))
    out.coalesce(1).write.mode("overwrite").option("encoding", "UTF-8").json(path)
    return path


def write_source_manifest(spark: SparkSession, sources: dict[str, str], path: str) -> DataFrame:
    """One row per source: name, n_files, size_bytes, sha256 and the dataset_version of all.

    Also writes one JSON line per data file (name, relative_path, size_bytes,
    sha256) under ``path``; the digests returned are folded from what was
    written, so both always agree.
    """
    columns = ["name", "relative_path", "size_bytes", "sha256"]
    hashed_files(spark, sources).select("modified", *columns).write.mode("overwrite").option("encoding", "UTF-8").json(path)
    written = spark.read.schema("name string, relative_path string, size_bytes bigint, sha256 string, modified timestamp").json(path)
    digests = source_digests(written)
    # One row per source on the left, one row in all on the right.
    return digests.crossJoin(fold_version(digests).select("dataset_version")).select("name", "n_files", "size_bytes", "sha256", "dataset_version")
