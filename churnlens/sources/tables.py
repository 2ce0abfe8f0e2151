"""Reading the source sheets: declared schemas, header cleaning, exact drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnlens.functions.columns import col, nan_to_null
from churnlens.sources.schemas import SOURCE_SCHEMAS
from churnlens.spec import DEFAULT_SPEC, DatasetSpec


def join_path(folder: str, name: str) -> str:
    return folder.rstrip("/") + "/" + name


def clean_header(name: str) -> str:
    """Trim, then delete every space and underscore; case is kept."""
    return name.strip().replace(" ", "").replace("_", "")


def clean_column_names(df: DataFrame) -> DataFrame:
    """Rename every column to its cleaned header; two equal results are an error."""
    cleaned = [clean_header(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, new in zip(df.columns, cleaned):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {raw!r} both clean to {new!r}")
        seen[new] = raw
    return df.select(*(col(raw).alias(new) for raw, new in zip(df.columns, cleaned)))


def drop_exact(df: DataFrame, names) -> DataFrame:
    """Drop columns whose names equal one of ``names`` exactly (case counts).

    ``DataFrame.drop`` resolves names case-insensitively by default, so it
    would also remove ``RecordCount`` when asked for ``recordcount``.
    """
    names = set(names)
    return df.select(*(col(c) for c in df.columns if c not in names))


def read_source(
    spark: SparkSession, data_dir: str, table: str, schema: StructType | None = None, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """One raw source with every column its files hold, in their order.

    Declared columns get their declared types, and others keep the stored
    ones. A declared column that the files lack is an error, since jobs would
    otherwise take its values for missing.
    """
    declared = {f.name: f.dataType for f in (schema or SOURCE_SCHEMAS.get(table) or StructType([])).fields}
    raw = spark.read.parquet(join_path(data_dir, spec.source_file(table)))
    if absent := [name for name in declared if name not in raw.columns]:
        raise ValueError(f"source {table!r} lacks the columns {absent}")
    return raw.select(
        *(col(f.name) if declared.get(f.name, f.dataType) == f.dataType else col(f.name).cast(declared[f.name]).alias(f.name) for f in raw.schema.fields)
    )


def clean_source(raw: DataFrame, spec: DatasetSpec = DEFAULT_SPEC) -> DataFrame:
    """Cleaned headers, load-time drops applied, NaN turned into NULL."""
    return nan_to_null(drop_exact(clean_column_names(raw), spec.dropped_on_load))


def load_tables(spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC) -> dict[str, DataFrame]:
    """Every named source, cleaned, keyed by its name."""
    return {t: clean_source(read_source(spark, data_dir, t, spec=spec), spec) for t in spec.sources}


def header_map(spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per source column: table_name, position, raw_name, clean_name.

    The headers come from each file's own schema, so a source whose layout
    differs from the declared one is reported as it is stored.
    """
    rows = []
    for table in spec.sources:
        raw = spark.read.parquet(join_path(data_dir, spec.source_file(table)))
        clean_column_names(raw)  # raises on a collision
        for pos, name in enumerate(raw.columns, start=1):
            rows.append((table, pos, name, clean_header(name)))
    return spark.createDataFrame(rows, "table_name string, position int, raw_name string, clean_name string")


def table_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per cleaned source: table_name, n_rows, column_names.

    All counts run in one job: each source is reduced to one row and the rows
    are unioned.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"),
            F.col("n_rows"),
            F.array(*(F.lit(c) for c in df.columns)).cast("array<string>").alias("column_names"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
