"""DuckDB reference queries for the jobs in `drift`."""

from gangway.plans.features_sql import feature_slots_sql
from gangway.plans.shared_sql import (
    CATEGORICAL,
    CURRENT_PREPROCESSOR,
    IS_SCORABLE,
    VALID_REQUESTS,
    feature_vector_sql,
    finite_mean_sql,
    melt_sql,
    score_sql,
)


def _mean_shift_sql(current: str, baseline: str) -> str:
    return f"CASE WHEN {baseline} > 0 THEN abs({current} - {baseline}) / {baseline} > 0.15 ELSE false END"


def _drift_results_sql(
    relation: str, leading_columns: str, group_by: str = "()"
) -> str:
    baseline_age = f"(SELECT {finite_mean_sql('age')} FROM passengers)"
    baseline_fare = f"(SELECT {finite_mean_sql('fare')} FROM passengers)"
    return f"""
    SELECT * EXCLUDE (ports), {_mean_shift_sql("age_mean", baseline_age)} AS age_drift,
           {_mean_shift_sql("fare_mean", baseline_fare)} AS fare_drift, ports AS unseen_ports,
           {_mean_shift_sql("age_mean", baseline_age)} OR {_mean_shift_sql("fare_mean", baseline_fare)}
               OR len(ports) > 0 AS overall_drift
    FROM (
        SELECT {leading_columns}, {finite_mean_sql("age")} AS age_mean,
               {finite_mean_sql("fare")} AS fare_mean,
               list_sort(coalesce(list(DISTINCT embarked) FILTER (is_unseen), []),
                         'ASC', 'NULLS FIRST') AS ports
        FROM (SELECT *, NOT EXISTS (SELECT 1 FROM passengers known
                                    WHERE known.embarked IS NOT DISTINCT FROM r.embarked)
                            AS is_unseen
              FROM {relation} r)
        GROUP BY {group_by})"""


DRIFT_REPORT = f"""
WITH verdict AS ({_drift_results_sql("new_passengers", "count(*) AS row_count")})
SELECT 'age' AS feature, 'Mean Shift' AS test,
       (SELECT {finite_mean_sql("age")} FROM passengers) AS baseline_mean, age_mean AS new_data_mean,
       NULL::VARCHAR[] AS unseen_values, age_drift AS drift_detected, overall_drift
FROM verdict
UNION ALL
SELECT 'fare', 'Mean Shift', (SELECT {finite_mean_sql("fare")} FROM passengers), fare_mean, NULL,
       fare_drift, overall_drift
FROM verdict
UNION ALL
SELECT 'embarked', 'Unseen Category Check', NULL, NULL, unseen_ports, len(unseen_ports) > 0,
       overall_drift
FROM verdict
"""

SPOT_CHECK = _drift_results_sql(
    "(SELECT * FROM holdout_passengers ORDER BY passenger_id LIMIT 50)",
    "count(*)::INTEGER AS sample_rows",
)

DRIFT_BY_BATCH = _drift_results_sql(
    "new_passengers", "batch_id, count(*) AS row_count", "batch_id"
)

DRIFT_BY_CALLER = _drift_results_sql(
    VALID_REQUESTS, "caller_id, count(*) AS request_count", "caller_id"
)

DRIFT_BY_DAY = _drift_results_sql(
    "new_passengers",
    "coalesce(booked_at, loaded_at)::DATE AS booking_day, count(*) AS row_count",
    "booking_day",
)

# Assumes requests are delivered to the stream in `received_at` order.
DRIFT_BY_CLOSED_DAY = f"""
WITH timely AS MATERIALIZED (
    SELECT DISTINCT request_id, least(sent_at, received_at)::DATE AS request_day
    FROM score_requests WHERE received_at::DATE - request_day < 2),
closed AS (
    SELECT * FROM timely JOIN {VALID_REQUESTS} USING (request_id)
    WHERE request_day <= (SELECT max(request_day) - 2 FROM timely))
{_drift_results_sql("closed", "request_day, count(*) AS request_count", "request_day")}
"""

_TEXT_COLUMNS = (*CATEGORICAL, "cabin", "ticket")

UNSEEN_VALUES = f"""
SELECT n.feature, n.category, count(*) AS row_count
FROM {melt_sql("new_passengers", _TEXT_COLUMNS)} n
ANTI JOIN {melt_sql("passengers", _TEXT_COLUMNS)} known
    ON n.feature = known.feature AND n.category IS NOT DISTINCT FROM known.category
GROUP BY ALL
"""


def _slot_means_sql(table: str) -> str:
    return f"""(
    SELECT slot, avg(x) AS mean
    FROM (SELECT generate_subscripts(v, 1) - 1 AS slot, unnest(v) AS x
          FROM (SELECT {feature_vector_sql()} AS v FROM {table}, {CURRENT_PREPROCESSOR}
                WHERE {IS_SCORABLE}))
    GROUP BY slot)"""


SLOT_DRIFT = f"""
SELECT s.slot, source_column, category, coalesce(older.mean, 0) AS baseline_mean,
       coalesce(newer.mean, 0) AS new_data_mean,
       CASE WHEN baseline_mean > 0
            THEN round(abs(new_data_mean - baseline_mean) / baseline_mean, 9) > 0.15
            ELSE false END AS drift_detected
FROM ({feature_slots_sql(CURRENT_PREPROCESSOR)}) s
LEFT JOIN {_slot_means_sql("passengers")} older ON older.slot = s.slot
LEFT JOIN {_slot_means_sql("new_passengers")} newer ON newer.slot = s.slot
"""

PROBABILITY_DRIFT = f"""
SELECT *, {_mean_shift_sql("mean_probability", "baseline_probability")} AS drift_detected
FROM (SELECT loaded_at::DATE AS load_day, count(*) AS scored_rows,
             avg(probability) AS mean_probability
      FROM {score_sql("new_passengers")} GROUP BY load_day),
     (SELECT coalesce(avg(probability), 0) AS baseline_probability FROM {score_sql("passengers")})
"""

UNKNOWN_CATEGORIES = f"""
WITH sent AS MATERIALIZED {VALID_REQUESTS}
SELECT feature, category, count(*) AS request_count, min(received_at) AS first_seen,
       max(received_at) AS last_seen
FROM {melt_sql("sent", CATEGORICAL, ", received_at")}
ANTI JOIN (SELECT source_column AS feature, category FROM ({feature_slots_sql(CURRENT_PREPROCESSOR)}))
    USING (feature, category)
GROUP BY ALL
"""
