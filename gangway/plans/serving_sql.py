"""DuckDB reference queries for the jobs in `serving`."""

from gangway.plans.shared_sql import PREVIOUS_VERSION, VALID_REQUESTS, score_sql

_PREDICTION = "(probability > 0.5)::INTEGER AS prediction"
_LABEL = "['Not Survived', 'Survived'][prediction + 1] AS prediction_label"

RECORD_PREDICTIONS = f"""
SELECT record_id, n.passenger_id, probability, {_PREDICTION}, {_LABEL}
FROM new_passengers n LEFT JOIN {score_sql("new_passengers")} USING (record_id)
"""

CHANGED_PREDICTIONS = f"""
SELECT record_id, newer.passenger_id, older.probability AS previous_probability,
       newer.probability AS current_probability,
       (newer.probability > 0.5)::INTEGER AS current_prediction
FROM {score_sql("new_passengers", PREVIOUS_VERSION)} older
JOIN {score_sql("new_passengers")} newer USING (record_id)
WHERE (older.probability > 0.5) <> (newer.probability > 0.5)
"""

PREDICTIONS_BY_VERSION = f"""
SELECT model_version, passenger_id, listed.model_family AS loaded_family, probability, {_PREDICTION}
FROM {score_sql("holdout_passengers", "m.model_version")}
JOIN saved_models listed USING (model_version)
"""

AUDITED_REPLIES = f"""
WITH dated AS MATERIALIZED (
    SELECT *, (SELECT arg_max(model_version, (registered_at, model_version)) FROM saved_models
               WHERE registered_at <= received_at) AS in_force
    FROM {VALID_REQUESTS})
SELECT request_id, model_version, probability, {_PREDICTION}
FROM dated LEFT JOIN {score_sql("dated", "r.in_force")} USING (request_id)
"""

REPLIES = f"""
SELECT request_id, probability IS NOT NULL AS accepted, {_PREDICTION}, {_LABEL}
FROM (SELECT DISTINCT request_id FROM score_requests)
LEFT JOIN {score_sql(VALID_REQUESTS)} USING (request_id)
"""

# Predictions from the two latest versions; across a redeployment, each response matches one.
POSSIBLE_REPLIES = f"""
SELECT request_id, model_version, probability, {_PREDICTION}
FROM {score_sql(VALID_REQUESTS, f"greatest(m.model_version, {PREVIOUS_VERSION})")}
"""

LATEST_PREDICTIONS = f"""
WITH latest AS (
    SELECT * FROM new_passengers WHERE passenger_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY passenger_id ORDER BY booked_at DESC NULLS LAST, record_id DESC) = 1)
SELECT latest.passenger_id, record_id, probability, {_PREDICTION}
FROM latest LEFT JOIN {score_sql("latest")} USING (record_id)
"""

HOURLY_OUTCOMES = f"""
SELECT date_trunc('hour', coalesce(logged.sent_at, logged.received_at)) AS hour_start,
       count(*) AS requests, count(*) - count(probability) AS rejected,
       count(*) FILTER (probability > 0.5) AS predicted_survivors,
       avg(probability) AS mean_probability
FROM (SELECT DISTINCT * FROM score_requests) logged
LEFT JOIN {score_sql(VALID_REQUESTS)} USING (request_id)
GROUP BY hour_start
"""
