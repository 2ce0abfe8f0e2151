"""The service change feed as a Structured Streaming source.

Two streams read the feed's Parquet files as they land:

* :func:`run_feed_merge` applies each micro-batch to the service state
  table. Invalid messages go to a quarantine side table; valid ones are
  reduced to one deciding message per customer and merged into the state.
  Every batch writes a new state version named by its batch id, built from
  the previous version, so a batch re-run after a failure rewrites the same
  version from the same input (exactly once). Because the merge keeps each
  customer's last (effective_at, update_id) and a tombstone for deletes, a
  redelivered or late message changes nothing it should not, and the state
  after the whole feed equals the one-batch merge.

* :func:`run_hourly_counts` counts applied changes per one-hour window of
  effective time. A message counts when it is loaded at most seven days
  after its window ends; the watermark lets Spark close each window and
  drop its state once that week has passed. The counts are written by the
  file sink, whose commit log makes restarts exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import changefeed as cf
from churnlens.sources.schemas import SOURCE_SCHEMAS
from churnlens.sources.tables import clean_source, join_path, read_source
from churnlens.spec import DEFAULT_SPEC, DatasetSpec

# A window closes this long after its end; later messages are too late.
ALLOWED_LATENESS_MICROS = 7 * 24 * 3600 * 1_000_000
WINDOW = "1 hour"
# The watermark trails the latest effective time by the allowed lateness plus
# one window, so a message inside the allowed lateness is never dropped by the
# de-duplication state before its window's own rule has been applied.
WATERMARK_DELAY = "7 days 1 hour"


def _fs_status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def feed_stream(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC, files_per_trigger: int | None = None
) -> DataFrame:
    """The feed as a stream of its Parquet files, with the declared schema.

    The feed may be one file or a folder of part files; new files in the
    folder are picked up as they arrive.
    """
    path = join_path(data_dir, spec.source_file(spec.feed_table))
    reader = spark.readStream.schema(SOURCE_SCHEMAS[spec.feed_table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    fs, hpath = _fs_status(spark, path)
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", hpath.getName()).parquet(str(hpath.getParent()))


def _committed_versions(spark: SparkSession, state_root: str) -> list[int]:
    fs, root = _fs_status(spark, state_root)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("batch=") and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def state_path(state_root: str, batch_id: int | None) -> str:
    return join_path(state_root, "initial" if batch_id is None else f"batch={batch_id}")


def latest_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest committed state version (tombstones included)."""
    state_root = join_path(out_dir, "state")
    versions = _committed_versions(spark, state_root)
    return spark.read.parquet(state_path(state_root, versions[-1] if versions else None))


def run_feed_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    spec: DatasetSpec = DEFAULT_SPEC,
    files_per_trigger: int | None = None,
) -> None:
    """Apply every feed file that has arrived to the state under ``out_dir``.

    ``out_dir`` holds ``state/`` (one version per batch), ``quarantine/``
    (one folder per batch) and ``_checkpoint/``. Calling this again resumes
    after the last committed batch and applies only new files.
    """
    state_root = join_path(out_dir, "state")
    quarantine_root = join_path(out_dir, "quarantine")
    initial = state_path(state_root, None)
    fs, hinitial = _fs_status(spark, initial)
    if not fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(hinitial, "_SUCCESS")):
        services = clean_source(read_source(spark, data_dir, "services", spec=spec), spec)
        cf.initial_state(services, spec).write.mode("overwrite").parquet(initial)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        cf.quarantined(batch, spec).write.mode("overwrite").parquet(join_path(quarantine_root, f"batch={batch_id}"))
        earlier = [v for v in _committed_versions(session, state_root) if v < batch_id]
        previous = session.read.parquet(state_path(state_root, earlier[-1] if earlier else None))
        latest = cf.latest_per_customer(batch.where(cf.rejection_reason(spec).isNull()), spec)
        merged = cf.merge_state(previous, latest, spec)
        merged.write.mode("overwrite").parquet(state_path(state_root, batch_id))

    query = (
        feed_stream(spark, data_dir, spec, files_per_trigger)
        .writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", join_path(out_dir, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def quarantine_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantine side table, once per ``update_id`` across batches."""
    side = spark.read.parquet(join_path(out_dir, "quarantine"))
    return cf.one_per_update(side.select("update_id", "customer_id", "op", "reason", "loaded_at"))


def _in_time() -> Column:
    """Loaded at most 7 days after the window ``w`` ends, whatever the session's time zone."""
    return F.unix_micros("loaded_at") <= F.unix_micros("w.end") + ALLOWED_LATENESS_MICROS


def hourly_counts_stream(feed: DataFrame, spec: DatasetSpec = DEFAULT_SPEC) -> DataFrame:
    """window_start, window_end, op, n_messages, n_customers per closed window.

    Two chained stateful aggregations: per (window, op, customer) first,
    then per (window, op), so distinct customers are counted exactly without
    keeping every customer id of a window in one aggregation buffer.
    """
    valid = feed.where(cf.rejection_reason(spec).isNull()).withWatermark("effective_at", WATERMARK_DELAY)
    once = valid.dropDuplicatesWithinWatermark(["update_id"])
    windowed = once.withColumn("w", F.window("effective_at", WINDOW))
    in_time = windowed.where(_in_time())
    per_customer = in_time.groupBy(F.col("w").alias("window"), "op", "customer_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_window = per_customer.groupBy(F.window(F.window_time("window"), WINDOW).alias("w2"), "op").agg(
        F.sum("n").alias("n_messages"), F.count(F.lit(1)).alias("n_customers")
    )
    return per_window.select(
        F.col("w2.start").alias("window_start"),
        F.col("w2.end").alias("window_end"),
        "op",
        F.col("n_messages").cast("bigint").alias("n_messages"),
        "n_customers",
    )


def hourly_counts_batch(feed: DataFrame, spec: DatasetSpec = DEFAULT_SPEC) -> DataFrame:
    """The same counts over a finished feed in one batch, for every window
    (closed or not)."""
    valid = cf.valid_messages(feed, spec).withColumn("w", F.window("effective_at", WINDOW))
    in_time = valid.where(_in_time())
    return in_time.groupBy("w", "op").agg(
        F.count(F.lit(1)).alias("n_messages"), F.countDistinct("customer_id").alias("n_customers")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "op", "n_messages", "n_customers")


def final_hourly_counts(spark: SparkSession, data_dir: str, out_dir: str, spec: DatasetSpec = DEFAULT_SPEC) -> DataFrame:
    """Counts after the whole feed: the windows the stream has closed, plus
    the windows still open when the feed ended, counted from the feed with
    the same rules."""
    closed = spark.read.parquet(join_path(out_dir, "counts"))
    feed = read_source(spark, data_dir, spec.feed_table, spec=spec)
    still_open = hourly_counts_batch(feed, spec).join(closed.select("window_start", "op"), ["window_start", "op"], "left_anti")
    return closed.unionByName(still_open)


def run_hourly_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    spec: DatasetSpec = DEFAULT_SPEC,
    files_per_trigger: int | None = None,
) -> None:
    """Append each closed window's counts to ``out_dir/counts``."""
    query = (
        hourly_counts_stream(feed_stream(spark, data_dir, spec, files_per_trigger), spec)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", join_path(out_dir, "counts"))
        .option("checkpointLocation", join_path(out_dir, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
