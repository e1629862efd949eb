"""DuckDB SQL fragments shared by the `*_sql` modules.

The queries read each table through a view of the same name and share no code with the Spark jobs.
"""

IS_USABLE = "survived IN (0, 1) AND sibsp IS NOT NULL AND parch IS NOT NULL"
IS_SCORABLE = "sibsp IS NOT NULL AND parch IS NOT NULL"
CURRENT_VERSION = "(SELECT max(model_version) FROM saved_models)"
PREVIOUS_VERSION = f"(SELECT max(model_version) FROM saved_models WHERE model_version < {CURRENT_VERSION})"
CURRENT_PREPROCESSOR = f"(SELECT preprocessor AS p FROM saved_models WHERE model_version = {CURRENT_VERSION})"
CATEGORICAL = ("pclass", "sex", "embarked")


def finite_mean_sql(column: str) -> str:
    return f"coalesce(avg({column}) FILTER (isfinite({column})), 0)"


def impute_sql(column: str, mean: str) -> str:
    return f"CASE WHEN isfinite({column}) THEN {column} ELSE {mean} END"


def melt_sql(table: str, columns: tuple[str, ...], extra_columns: str = "") -> str:
    """Build a subquery that unpivots `columns` into (feature, category) rows."""
    selects = (
        f"SELECT '{column}' AS feature, {column}::VARCHAR AS category {extra_columns} FROM {table}"
        for column in columns
    )
    return f"({' UNION ALL '.join(selects)})"


def labels(table: str, column: str) -> str:
    """Build a scalar subquery listing a column's distinct non-null values, most frequent first."""
    return f"""(
        SELECT coalesce(list(label ORDER BY n DESC, label), [])
        FROM (SELECT {column}::VARCHAR AS label, count(*) AS n FROM {table}
              WHERE {column} IS NOT NULL GROUP BY 1))"""


def one_hot(column: str, label_list: str) -> str:
    return f"[(label IS NOT DISTINCT FROM {column}::VARCHAR)::DOUBLE FOR label IN {label_list}]"


FITTED_PREPROCESSOR = f"""(
    SELECT {{
        age_mean: {finite_mean_sql("age")}, fare_mean: {finite_mean_sql("fare")},
        pclass_labels: {labels("passengers", "pclass")},
        sex_labels: {labels("passengers", "sex")},
        embarked_labels: {labels("passengers", "embarked")}
    }} AS p FROM passengers)"""


def feature_vector_sql(preprocessor: str = "p") -> str:
    """Build the feature vector expression for a scorable row using the `preprocessor` struct."""
    one_hot_features = " || ".join(
        one_hot(column, f"{preprocessor}.{column}_labels") for column in CATEGORICAL
    )
    return f"""({one_hot_features} || [
        {impute_sql("age", f"{preprocessor}.age_mean")}, {impute_sql("fare", f"{preprocessor}.fare_mean")},
        (sibsp::BIGINT + parch + 1)::DOUBLE, (sibsp::BIGINT + parch = 0)::DOUBLE])"""


def score_sql(relation: str, version: str = CURRENT_VERSION) -> str:
    """Build a subquery of scorable rows with `model_version`, `model_family` and `probability`."""
    return f"""(
    WITH RECURSIVE
    pairs AS MATERIALIZED (
        SELECT row_number() OVER () AS pair_no, r.*, m.model_version, m.model_family,
               m.classifier.intercept AS intercept, m.classifier.weights AS weights,
               {feature_vector_sql("m.preprocessor")} AS slots
        FROM {relation} r JOIN saved_models m ON m.model_version = {version}
        WHERE {IS_SCORABLE}),
    trees AS (
        SELECT model_version, generate_subscripts(classifier.trees, 1) AS tree_no,
               unnest(classifier.trees) AS tree
        FROM saved_models),
    nodes AS MATERIALIZED (
        SELECT model_version, tree_no, tree.tree_weight AS tree_weight,
               (generate_subscripts(tree.nodes, 1) - 1)::INTEGER AS node_no,
               unnest(tree.nodes, recursive := true)
        FROM trees),
    walk AS (
        SELECT pair_no, n.* FROM pairs JOIN nodes n USING (model_version) WHERE node_no = 0
        UNION ALL
        SELECT step.pair_no, n.*
        FROM (SELECT pair_no, w.model_version, tree_no,
                     CASE WHEN slots[slot + 1] <= threshold THEN left_node ELSE right_node END
                         AS node_no
              FROM walk w JOIN pairs USING (pair_no) WHERE slot IS NOT NULL) step
        JOIN nodes n USING (model_version, tree_no, node_no)),
    sums AS (
        SELECT pairs.*, intercept + coalesce(from_trees, 0)
               + coalesce(list_sum([weight * slots[i] FOR weight, i IN weights]), 0) AS total
        FROM pairs LEFT JOIN (
            SELECT pair_no, sum(tree_weight * leaf_value ORDER BY tree_no) AS from_trees
            FROM walk WHERE slot IS NULL GROUP BY pair_no) USING (pair_no))
    SELECT * EXCLUDE (pair_no, intercept, weights, slots, total),
           CASE model_family WHEN 'LogisticRegression' THEN 1 / (1 + exp(-total))
                             WHEN 'GBT' THEN 1 / (1 + exp(-2 * total))
                             ELSE total END AS probability
    FROM sums)"""


def metrics_sql(relation: str, group_by: str, score: str = "probability") -> str:
    """Build a subquery of per-group counts, accuracy and AUC from mid-ranks (Mann-Whitney)."""
    return f"""(
    SELECT {group_by}, count(*) AS row_count,
           count(*) FILTER (survived = 1) AS positives, count(*) FILTER (survived = 0) AS negatives,
           (sum(mid_rank) FILTER (survived = 1) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS auc,
           avg((({score} > 0.5)::INTEGER = survived)::DOUBLE) AS accuracy
    FROM (SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY {score})
                    + (count(*) OVER (PARTITION BY {group_by}, {score}) - 1) / 2 AS mid_rank
          FROM {relation})
    GROUP BY {group_by})"""


# One row per request and expected field: whether the field is present, and its value if valid.
REQUEST_FIELDS = r"""(
    WITH requests AS (
        SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
                      AS is_object
        FROM (SELECT DISTINCT * FROM score_requests)),
    members AS (
        SELECT request_id, member.key AS field_name,
               arg_max(member.type, member.id) AS json_kind,
               arg_max_null(member.value ->> '$', member.id) AS text
        FROM (SELECT * FROM requests WHERE is_object) r, json_each(r.body) member
        GROUP BY ALL),
    expected(field_name, kind) AS (
        VALUES ('Pclass', 'whole'), ('Sex', 'text'), ('Age', 'number'), ('SibSp', 'whole'),
               ('Parch', 'whole'), ('Fare', 'number'), ('Embarked', 'text'))
    SELECT request_id, caller_id, sent_at, received_at, is_object, field_name, text,
           coalesce(json_kind <> 'NULL', false) AS is_sent,
           CASE WHEN regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
                THEN try_cast(text AS DOUBLE) END AS number,
           coalesce(CASE kind
               WHEN 'text' THEN json_kind = 'VARCHAR'
               WHEN 'number' THEN isfinite(number)
               ELSE number = floor(number) AND number BETWEEN -2147483648 AND 2147483647
           END, false) AS is_acceptable
    FROM (SELECT * FROM requests, expected) LEFT JOIN members USING (request_id, field_name))"""

VALID_REQUESTS = f"""(
    SELECT request_id, caller_id, sent_at, received_at,
           max(number) FILTER (field_name = 'Pclass')::INTEGER AS pclass,
           max(text) FILTER (field_name = 'Sex') AS sex,
           max(number) FILTER (field_name = 'Age') AS age,
           max(number) FILTER (field_name = 'SibSp')::INTEGER AS sibsp,
           max(number) FILTER (field_name = 'Parch')::INTEGER AS parch,
           max(number) FILTER (field_name = 'Fare') AS fare,
           max(text) FILTER (field_name = 'Embarked') AS embarked
    FROM {REQUEST_FIELDS} WHERE is_acceptable
    GROUP BY request_id, caller_id, sent_at, received_at HAVING count(*) = 7)"""
