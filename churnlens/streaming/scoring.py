"""Re-scoring customers as their service changes arrive.

Each micro-batch of the change feed is reduced to the deciding message per
customer (latest effective_at, then update_id). Upserts for customers of the
customer table replace that customer's eight service columns and are scored
by the saved model; upserts the model cannot score (a customer it has no
profile for, or no saved model at all) are scored by the tenure-and-contract
rule from the message itself. Deletes are written without a score, so that
they also end scores from other batches. Every batch writes to its own folder,
so a batch re-run after a failure replaces exactly its own output.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.columns import col
from churnlens.operators import changefeed as cf
from churnlens.operators.models import rule_scores, score_rows
from churnlens.sources.tables import join_path
from churnlens.spec import DEFAULT_SPEC, DatasetSpec
from churnlens.streaming.feed import feed_stream

OUTPUT_COLUMNS = ("customerid", "update_id", "effective_at", "score", "prediction", "scored_by")


DELETED = "deleted"


def deciding_messages(changes: DataFrame, spec: DatasetSpec = DEFAULT_SPEC) -> DataFrame:
    """The latest valid message of each customer; redelivered copies don't matter to it."""
    return cf.latest_per_customer(changes.where(cf.rejection_reason(spec).isNull()), spec)


def deletions(changes: DataFrame, spec: DatasetSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows in the shape of scores for customers whose deciding message is a delete."""
    gone = deciding_messages(changes, spec).where(F.col("op") == "delete")
    nothing = (F.lit(None).cast("double").alias("score"), F.lit(None).cast("int").alias("prediction"))
    return gone.select(spec.key, "update_id", "effective_at", *nothing, F.lit(DELETED).alias("scored_by"))


def rescore(
    changes: DataFrame, profiles: DataFrame, model: PipelineModel | None, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Scores for the deciding upsert of each customer in ``changes``.

    ``profiles`` is the customer table; a customer with several profile rows
    is scored once per row, as the batch scoring does.
    """
    latest = deciding_messages(changes, spec).where(F.col("op") == "upsert")
    service_cols = cf.service_columns(spec)
    if model is None:
        by_rule = rule_scores(latest)
        return by_rule.select(
            spec.key, "update_id", "effective_at", "score", "prediction", F.lit("rule").alias("scored_by")
        )
    base = profiles.select(*(col(c) for c in profiles.columns if c not in service_cols))
    known = latest.join(base, spec.key, "inner")
    updated = known.select(*(col(c) for c in profiles.columns), "update_id", "effective_at")
    by_model = score_rows(model, updated).select(
        spec.key, "update_id", "effective_at", "score", "prediction", F.lit("model").alias("scored_by")
    )
    unknown = latest.join(base.select(spec.key).distinct(), spec.key, "left_anti")
    by_rule = rule_scores(unknown).select(
        spec.key, "update_id", "effective_at", "score", "prediction", F.lit("rule").alias("scored_by")
    )
    return by_model.unionByName(by_rule)


def run_incremental_scoring(
    spark: SparkSession,
    data_dir: str,
    profiles: DataFrame,
    model_dir: str | None,
    out_dir: str,
    spec: DatasetSpec = DEFAULT_SPEC,
    files_per_trigger: int | None = None,
) -> None:
    """Score every feed file that has arrived; resume from the checkpoint."""
    model = PipelineModel.load(join_path(model_dir, "model")) if model_dir else None

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        out = rescore(batch, profiles, model, spec).unionByName(deletions(batch, spec))
        out.write.mode("overwrite").parquet(join_path(out_dir, f"scores/batch={batch_id}"))

    query = (
        feed_stream(spark, data_dir, spec, files_per_trigger)
        .writeStream.foreachBatch(score_batch)
        .option("checkpointLocation", join_path(out_dir, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    """One newest score per customer over all batches written so far.

    The newest message decides, whichever batch it came in, and a customer
    whose newest message is a delete has no score. A customer with several
    profile rows gets the highest of their scores.
    """
    ranked = F.struct("effective_at", "update_id", "score", "prediction", "scored_by")
    newest = spark.read.parquet(join_path(out_dir, "scores")).groupBy("customerid").agg(F.max(ranked).alias("of"))
    return newest.select("customerid", "of.*").where(F.col("scored_by") != DELETED).select(*OUTPUT_COLUMNS)
