"""DuckDB reference queries for the jobs in `datasets`."""

from gangway.plans.shared_sql import CATEGORICAL, melt_sql, metrics_sql

TRAINING_VALIDATION_ERRORS = """
SELECT passenger_id, [fault FOR fault IN [
           CASE WHEN survived IS NULL THEN 'label_null' END,
           CASE WHEN survived NOT IN (0, 1) THEN 'label_not_binary' END,
           CASE WHEN sibsp IS NULL THEN 'sibsp_null' END,
           CASE WHEN parch IS NULL THEN 'parch_null' END] IF fault IS NOT NULL] AS faults
FROM passengers WHERE len(faults) > 0
"""

KEY_SPLIT = """
SELECT passenger_id,
       (('0x' || md5(passenger_id::VARCHAR)[1:8])::BIGINT % 100)::INTEGER AS split_bucket,
       CASE WHEN split_bucket < 80 THEN 'train' ELSE 'test' END AS split
FROM passengers
"""

CATEGORY_COUNTS = f"""
SELECT feature, category, count(*) AS row_count,
       category IS NOT NULL AND row_number() OVER (
           PARTITION BY feature ORDER BY category IS NULL, count(*) DESC, category) = 1 AS is_mode
FROM {melt_sql("passengers", CATEGORICAL)} GROUP BY feature, category
"""

NUMERIC_SUMMARY = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS dataset, '{column}' AS feature, count(x) AS value_count,
           count(*) - count(x) AS missing_count, avg(x) AS mean_value,
           stddev_samp(x) AS stddev_value, min(x) AS min_value, max(x) AS max_value
    FROM (SELECT CASE WHEN isfinite({column}) THEN {column} END AS x FROM {table})
    """
    for table in ("passengers", "holdout_passengers", "new_passengers")
    for column in ("age", "fare")
)

_SCORE_COLUMNS = ["age", "fare", "pclass", "sibsp", "parch"]
_SCORES = " UNION ALL ".join(
    f"""SELECT '{column}' AS score_column, {column}::DOUBLE AS score, survived FROM passengers
        WHERE survived IN (0, 1) AND isfinite({column}::DOUBLE)"""
    for column in _SCORE_COLUMNS
)

COLUMN_AUC = f"""
SELECT score_column, coalesce(positives, 0) AS positives, coalesce(negatives, 0) AS negatives, auc
FROM (SELECT unnest({_SCORE_COLUMNS}) AS score_column)
LEFT JOIN {metrics_sql(f"({_SCORES})", "score_column", "score")} USING (score_column)
"""
