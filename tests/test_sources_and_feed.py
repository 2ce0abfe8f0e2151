"""What sources hold, rounding, exact quantiles, and feeds cut into several files."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.operators.profile import missing_report
from churnlens.operators.quantiles import exact_quantiles
from churnlens.plans.customer import customer_table
from churnlens.sources.tables import load_tables
from churnlens.streaming.scoring import latest_scores, run_incremental_scoring

TABLES = ("demographics", "locations", "services", "population", "churn_status", "service_updates")


def copy_sources(spark, data_root, folder, change):
    for name in TABLES:
        source = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        change(name, source).write.parquet(f"{folder}/{name}.parquet")


def test_a_missing_label_column_is_an_error(spark, data_root, scratch_dir):
    copy_sources(spark, data_root, scratch_dir, lambda name, df: df.drop("churn_value"))
    with pytest.raises(ValueError, match="churn_value"):
        customer_table(spark, scratch_dir)


def test_undeclared_columns_stay(spark, data_root, scratch_dir):
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        copy_sources(spark, data_root, scratch_dir, lambda name, df: df.withColumn("RecordCount", F.lit(7)) if name == "services" else df)
        columns = load_tables(spark, scratch_dir)["services"].columns
    finally:
        spark.conf.unset("spark.sql.caseSensitive")
    assert "RecordCount" in columns and "recordcount" not in columns


def test_missing_share_rounds_the_exact_percentage(spark):
    df = spark.range(160).select(F.when(F.col("id") >= 23, F.col("id")).alias("v"))
    assert missing_report(df).first()["pct"] == 14.38


def test_quantiles_equal_numpy(spark):
    values = np.random.default_rng(1).integers(0, 40, 501).astype(float)
    rows = [(float(v), None if i % 3 else float(v * v), None) for i, v in enumerate(values)]
    got = exact_quantiles(spark.createDataFrame(rows, "a double, b double, c double"), ["a", "b", "c"], (0.0, 0.25, 0.5, 0.9, 1.0))
    assert "c" not in got
    for name, column in (("a", values), ("b", values[::3] ** 2)):
        assert np.allclose(got[name], np.quantile(column, (0.0, 0.25, 0.5, 0.9, 1.0)))


def test_scores_do_not_depend_on_how_the_feed_is_cut(spark, data_root, tmp_path):
    feed = spark.read.parquet(f"{data_root}/sf0.001/service_updates.parquet")
    results = []
    for files in (1, 6):
        folder, out = str(tmp_path / f"in{files}"), str(tmp_path / f"out{files}")
        feed.repartition(files, "update_id").write.parquet(f"{folder}/service_updates.parquet")
        run_incremental_scoring(spark, folder, None, None, out, files_per_trigger=1)
        results.append(sorted(map(tuple, latest_scores(spark, out).collect())))
    assert results[0] == results[1] and results[0]
    assert len({row[0] for row in results[0]}) == len(results[0])
