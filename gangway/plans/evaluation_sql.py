"""DuckDB reference queries for the jobs in `evaluation`."""

from gangway.plans.shared_sql import (
    CATEGORICAL,
    CURRENT_VERSION,
    IS_USABLE,
    melt_sql,
    metrics_sql,
    score_sql,
)

_TEST_ROWS = f"(SELECT * FROM holdout_passengers WHERE {IS_USABLE})"

SCORED_TEST_ROWS = f"SELECT * FROM {score_sql(_TEST_ROWS)}"

VERSION_METRICS = f"""
SELECT model_version, model_family, coalesce(row_count, 0) AS test_rows, auc, accuracy
FROM saved_models
LEFT JOIN {metrics_sql(score_sql(_TEST_ROWS, "m.model_version"), "model_version")} USING (model_version)
"""

CHAMPION_METRICS = f"""
SELECT model_version, model_family, coalesce(row_count, 0) AS test_rows, auc AS final_test_auc,
       accuracy AS final_test_accuracy
FROM saved_models LEFT JOIN {metrics_sql(score_sql(_TEST_ROWS), "model_version")} USING (model_version)
WHERE model_version = {CURRENT_VERSION}
"""

CONFUSION_COUNTS = f"""
WITH tested AS MATERIALIZED ({SCORED_TEST_ROWS})
SELECT threshold_pct,
       count(*) FILTER (survived = 1 AND probability > threshold_pct / 100) AS true_positives,
       count(*) FILTER (survived = 0 AND probability > threshold_pct / 100) AS false_positives,
       count(*) FILTER (survived = 0 AND probability <= threshold_pct / 100) AS true_negatives,
       count(*) FILTER (survived = 1 AND probability <= threshold_pct / 100) AS false_negatives,
       (true_positives + true_negatives) / nullif(count(survived), 0) AS accuracy
FROM (SELECT unnest(range(1, 100))::INTEGER AS threshold_pct) LEFT JOIN tested ON true
GROUP BY threshold_pct
"""

SEGMENT_METRICS = f"""
WITH tested AS MATERIALIZED ({SCORED_TEST_ROWS})
SELECT feature, category, row_count AS test_rows, positives AS survivors, accuracy, auc
FROM {metrics_sql(melt_sql("tested", CATEGORICAL, ", survived, probability"), "feature, category")}
"""
