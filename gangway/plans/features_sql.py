"""DuckDB reference queries for the jobs in `features`."""

from gangway.plans.shared_sql import (
    CATEGORICAL,
    CURRENT_PREPROCESSOR,
    FITTED_PREPROCESSOR,
    IS_SCORABLE,
    IS_USABLE,
    feature_vector_sql,
    impute_sql,
    finite_mean_sql,
    labels,
    one_hot,
)


def feature_slots_sql(preprocessor: str) -> str:
    """Build a query returning one row per feature slot from a preprocessor subquery aliased `p`."""
    categorical_slots = " || ".join(
        f"""[{{source_column: '{column}', category: label, fill_value: NULL::DOUBLE}}
             FOR label IN p.{column}_labels]""" for column in CATEGORICAL
    )
    return f"""
    SELECT (generate_subscripts(slots, 1) - 1)::INTEGER AS slot, unnest(slots, recursive := true)
    FROM (SELECT {categorical_slots} || [
              {{source_column: 'age', category: NULL, fill_value: p.age_mean}},
              {{source_column: 'fare', category: NULL, fill_value: p.fare_mean}},
              {{source_column: 'family_size', category: NULL, fill_value: NULL}},
              {{source_column: 'is_alone', category: NULL, fill_value: NULL}}] AS slots
          FROM {preprocessor})"""


FITTED_SLOTS = feature_slots_sql(FITTED_PREPROCESSOR)

MODE_FILLED_RECORDS = f"""
SELECT record_id, coalesce(n.pclass, p.pclass_labels[1]::INTEGER) AS pclass,
       coalesce(n.sex, p.sex_labels[1]) AS sex,
       coalesce(n.embarked, p.embarked_labels[1]) AS embarked,
       (n.pclass IS NULL AND len(p.pclass_labels) > 0)::INTEGER
       + (n.sex IS NULL AND len(p.sex_labels) > 0)::INTEGER
       + (n.embarked IS NULL AND len(p.embarked_labels) > 0)::INTEGER AS filled_count
FROM new_passengers n, {FITTED_PREPROCESSOR}
"""

IMPUTED_NUMBERS = f"""
SELECT passenger_id, {impute_sql("age", "p.age_mean")} AS age_imputed,
       {impute_sql("fare", "p.fare_mean")} AS fare_imputed
FROM holdout_passengers, {FITTED_PREPROCESSOR}
"""

FAMILY_FEATURES = """
SELECT passenger_id, sibsp::BIGINT + parch + 1 AS family_size,
       CASE WHEN family_size = 1 THEN 1 ELSE 0 END AS is_alone
FROM passengers
"""

_INDICES = ", ".join(
    f"""coalesce(list_position(p.{column}_labels, {column}::VARCHAR) - 1,
                 len(p.{column}_labels))::INTEGER AS {column}_index"""
    for column in CATEGORICAL
)
_ONE_HOTS = ", ".join(f"{one_hot(c, f'p.{c}_labels')} AS {c}_ohe" for c in CATEGORICAL)

ENCODED_CATEGORIES = f"""
SELECT record_id, {_INDICES}, {_ONE_HOTS} FROM new_passengers, {FITTED_PREPROCESSOR}
"""

TICKET_INDICES = """
WITH ranked AS (
    SELECT ticket, row_number() OVER (ORDER BY count(*) DESC, ticket) - 1 AS place
    FROM passengers WHERE ticket IS NOT NULL GROUP BY ticket)
SELECT passenger_id, ticket, coalesce(place, (SELECT count(*) FROM ranked)) AS ticket_index
FROM passengers LEFT JOIN ranked USING (ticket)
"""

TRAINING_VECTORS = f"""
SELECT passenger_id, survived, {feature_vector_sql()} AS features
FROM passengers, {FITTED_PREPROCESSOR} WHERE {IS_USABLE}
"""

NEW_RECORD_VECTORS = f"""
SELECT record_id, CASE WHEN {IS_SCORABLE} THEN {feature_vector_sql()} END AS features
FROM new_passengers, {CURRENT_PREPROCESSOR}
"""

ORDER_VECTORS = f"""
WITH complete AS (
    SELECT * REPLACE (
        coalesce(o_orderpriority, {labels("orders", "o_orderpriority")}[1]) AS o_orderpriority)
    FROM orders),
fitted AS (
    SELECT {labels("complete", "o_orderstatus")} AS statuses,
           {labels("complete", "o_orderpriority")} AS priorities,
           {finite_mean_sql("o_totalprice")} AS mean_price
    FROM complete)
SELECT o_orderkey,
       {one_hot("o_orderstatus", "statuses")} || {one_hot("o_orderpriority", "priorities")}
       || [{impute_sql("o_totalprice", "mean_price")}] AS features
FROM complete, fitted
"""
