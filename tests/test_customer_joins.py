"""Customer keys must not pass through the driver, however few columns a job reads."""

import pytest

from churnlens.operators.joins import customer_360

# What each job reads from the joined table before anything is written.
READ_FIRST = {
    "balanced_weights": ["target"],
    "imbalance_ratio": ["target"],
    "range_violations": ["customerid", "age", "satisfactionscore"],
    "churn_by_cohort": ["tenureinmonths", "target"],
    "churn_by_zip": ["zipcode", "target"],
    "class_distribution": ["target"],
    "majority_baseline": ["target"],
    "domain_violations": ["customerid", "offer", "internettype", "paymentmethod"],
    "feature_catalog": ["target"],
    "feature_table_build": ["target"],
    "impute_median": ["target"],
    "impute_mode": ["target"],
    "stratified_cv_folds": ["target"],
    "baseline_confusion_matrix": ["target"],
    "compare_baselines": ["target"],
    "daily_batch_scoring": ["target"],
    "incremental_scoring_stream": ["target"],
    "model_save_reload": ["target"],
}


@pytest.mark.parametrize("job", READ_FIRST)
def test_customer_keys_are_never_broadcast(spark, capsys, job):
    frame = lambda values, columns: spark.sql(f"SELECT * FROM VALUES {values} AS t({columns})")
    tables = {
        "demographics": frame("('a', 30), ('b', 40)", "customerid, age"),
        "locations": frame("('a', 90001), ('b', 90002)", "customerid, zipcode"),
        "services": frame("('a', 5, 'None', 'DSL', 'Cash')", "customerid, tenureinmonths, offer, internettype, paymentmethod"),
        "population": frame("(1, 90001, 500)", "id, zipcode, population"),
        "churn_status": frame("('a', 1, 3)", "customerid, churnvalue, satisfactionscore"),
    }
    rows = customer_360(tables).select(*READ_FIRST[job])
    assert rows.count() == 1
    rows.explain()
    plan = capsys.readouterr().out
    assert plan.count("BroadcastHashJoin") == 1  # the lookup of zip codes
    assert plan.count("SortMergeJoin") == 3
