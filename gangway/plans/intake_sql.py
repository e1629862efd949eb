"""DuckDB reference queries for the jobs in `intake`."""

from gangway.plans.shared_sql import REQUEST_FIELDS, VALID_REQUESTS, labels

_HEADER = "PassengerId,Survived,Pclass,FullName,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"

# Types are ranked 1 int, 2 bigint, 3 double, 4 string; a value can be widened to any higher rank.
_PARSED_CSV_CTES = rf"""
records AS (
    SELECT *, [nullif(CASE WHEN raw LIKE '"%'
                           THEN replace(regexp_extract(raw, '^"((?:[^"]|"")*)', 1), '""', '"')
                           ELSE raw END, '')
               FOR raw IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?|[^,]*)', 1)] AS f
    FROM manifest_lines
    WHERE line_text <> '{_HEADER}' AND trim(line_text, ' ') <> ''),
cells AS (
    SELECT line_id, file_id, i, f[i] AS text, string_split('{_HEADER}', ',')[i] AS column_name,
           [2, 1, 1, 4, 4, 3, 1, 1, 4, 3, 4, 4][i] AS declared_rank,
           regexp_full_match(text, '[+-]?[0-9]+') AS is_whole,
           CASE WHEN is_whole AND try_cast(text AS INTEGER) IS NOT NULL THEN 1
                WHEN is_whole AND try_cast(text AS BIGINT) IS NOT NULL THEN 2
                WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 3
                WHEN text IS NOT NULL THEN 4 END AS own_rank
    FROM (SELECT *, unnest(range(1, 13)) AS i FROM records WHERE len(f) = 12)),
misfits AS (
    SELECT line_id, arg_min(column_name, i) AS bad_column
    FROM cells WHERE own_rank > declared_rank GROUP BY line_id),
sound AS MATERIALIZED (SELECT * FROM records ANTI JOIN misfits USING (line_id) WHERE len(f) = 12),
typed AS (
    SELECT file_id, f[1]::BIGINT AS passenger_id, f[2]::INTEGER AS survived,
           f[3]::INTEGER AS pclass, f[4] AS full_name, f[5] AS sex, f[6]::DOUBLE AS age,
           f[7]::INTEGER AS sibsp, f[8]::INTEGER AS parch, f[9] AS ticket, f[10]::DOUBLE AS fare,
           f[11] AS cabin, f[12] AS embarked
    FROM sound)
"""

WELL_FORMED_RECORDS = f"WITH {_PARSED_CSV_CTES} SELECT * FROM typed"

# The output of `prepare_data` without the split column, which is assigned pseudo-randomly.
FILLED_RECORDS = f"""
WITH {_PARSED_CSV_CTES}
SELECT * EXCLUDE (file_id)
         REPLACE (coalesce(embarked, {labels("typed", "embarked")}[1]) AS embarked)
FROM typed
"""

INFERRED_TYPES = f"""
WITH {_PARSED_CSV_CTES}
SELECT file_id, column_name,
       ['int', 'bigint', 'double', 'string'][coalesce(max(own_rank), 4)] AS inferred_type,
       count(text) AS value_count, count(*) - count(text) AS empty_count
FROM cells GROUP BY file_id, column_name
"""

MALFORMED_LINES = f"""
WITH {_PARSED_CSV_CTES}
SELECT line_id, file_id, line_text, len(f)::INTEGER AS field_count,
       CASE WHEN len(f) = 12 THEN 'bad_value' ELSE 'field_count' END AS reason, bad_column
FROM records LEFT JOIN misfits USING (line_id)
WHERE len(f) <> 12 OR bad_column IS NOT NULL
"""

TYPED_REQUESTS = f"""
SELECT request_id, v.sex IS NOT NULL AS is_valid, pclass, sex, age, sibsp, parch, fare, embarked
FROM (SELECT DISTINCT request_id FROM score_requests)
LEFT JOIN {VALID_REQUESTS} v USING (request_id)
"""

REQUEST_FIELD_ERRORS = f"""
SELECT DISTINCT request_id, CASE WHEN is_object THEN field_name ELSE 'body' END AS field_name,
       caller_id,
       CASE WHEN NOT is_object THEN 'not_object' WHEN is_sent THEN 'wrong_type' ELSE 'missing' END
           AS fault
FROM {REQUEST_FIELDS} WHERE NOT is_acceptable
"""
