"""DuckDB reference queries for the jobs in `tracking`."""

_SETTING_SCORES_CTES = """
standing AS (
    SELECT * FROM fold_scores
    QUALIFY row_number() OVER (PARTITION BY search_id, model_family, setting_no, fold_no
                               ORDER BY logged_at DESC, score_id DESC) = 1),
settings AS (
    SELECT search_id, model_family, setting_no,
           arg_max_null(params, (logged_at, score_id)) AS params,
           (count(*) FILTER (isfinite(auc)))::INTEGER AS fold_count,
           CASE WHEN fold_count = 5 THEN avg(auc) FILTER (isfinite(auc)) END AS avg_auc
    FROM standing GROUP BY search_id, model_family, setting_no)
"""

SETTING_SCORES = f"""
WITH {_SETTING_SCORES_CTES}
SELECT *, avg_auc IS NOT NULL AND row_number() OVER (
           PARTITION BY search_id, model_family
           ORDER BY round(avg_auc, 9) DESC NULLS LAST, setting_no) = 1 AS is_best
FROM settings
"""

SEARCH_CHAMPIONS = f"""
WITH {_SETTING_SCORES_CTES}
SELECT search_id, model_family, setting_no, params AS best_params, avg_auc AS best_overall_cv_auc,
       (count(DISTINCT model_family) OVER (PARTITION BY search_id))::INTEGER AS families_compared
FROM settings WHERE avg_auc IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY search_id
    ORDER BY round(avg_auc, 9) DESC,
             list_position(['LogisticRegression', 'DecisionTree', 'RandomForest', 'GBT'],
                           model_family) NULLS LAST,
             model_family, setting_no) = 1
"""

RUN_STATES = """
SELECT run_id, arg_max(parent_run_id, (event_at, event_id)) AS parent_run_id,
       arg_max(run_name, (event_at, event_id)) AS run_name,
       arg_max(run_status, (event_at, event_id)) AS run_status,
       min(event_at) FILTER (run_status = 'RUNNING') AS started_at,
       CASE WHEN arg_max(run_status, (event_at, event_id)) <> 'RUNNING' THEN max(event_at) END
           AS ended_at,
       count(DISTINCT event_id) AS event_count
FROM run_events GROUP BY run_id
"""

MERGED_REGISTRY = f"""
SELECT model_version, model_family, registered_at, NULL::BIGINT AS search_id, NULL::DOUBLE AS cv_auc
FROM saved_models
UNION ALL
SELECT (SELECT max(model_version) FROM saved_models)
           + row_number() OVER (ORDER BY ended_at, search_id),
       model_family, ended_at, search_id, best_overall_cv_auc
FROM ({SEARCH_CHAMPIONS}) JOIN ({RUN_STATES}) ON run_id = search_id
WHERE run_status = 'FINISHED'
"""
