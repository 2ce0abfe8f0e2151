"""Jobs that fingerprint the source files and record a dataset version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.session import run_folder
from churnlens.sources import files
from churnlens.spec import DEFAULT_SPEC, DatasetSpec


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.file_inventory(spark, data_dir)


def file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.file_checksums(spark, data_dir)


def dataset_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.dataset_version(spark, data_dir)


def dataset_version_manifest(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Fingerprint the sources, write the manifest as JSON and return it as written."""
    path = out_path or run_folder(spark, "dataset_manifest")
    files.write_manifest(files.manifest(spark, data_dir), path)
    schema = (
        "dataset_name string, dataset_version string, created_at_utc string, "
        f"files array<struct<{files.FILE_STRUCT.replace(' string', ':string').replace(' bigint', ':bigint')}>>"
    )
    written = spark.read.schema(schema).json(path)
    return written.select(
        "dataset_name",
        "dataset_version",
        "created_at_utc",
        F.col("files"),
    )


def source_manifest(spark: SparkSession, data_dir: str, out_path: str | None = None, spec: DatasetSpec = DEFAULT_SPEC) -> DataFrame:
    """Digest, size and number of data files of each source, with the version they make together.

    Sources are named after their tables and may be files or folders of part
    files. The manifest written lists every data file.
    """
    sources = {table: f"{data_dir.rstrip('/')}/{spec.source_file(table)}" for table in spec.sources}
    return files.write_source_manifest(spark, sources, out_path or run_folder(spark, "source_manifest"))
