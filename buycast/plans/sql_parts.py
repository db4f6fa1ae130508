"""DuckDB SQL fragments shared by the ``*_SQL`` statements of several queries."""

from collections.abc import Iterable

from buycast.schema import (
    ATTRIBUTES,
    CATEGORICAL_COLUMNS,
    NULL_FLAG_COLUMNS,
    NUMERIC_COLUMNS,
    SCALED_COLUMNS,
)


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def union_per_column(template: str, names: Iterable[str]) -> str:
    """Build a UNION ALL of one SELECT per column name."""
    return format_each(template, names, " UNION ALL ")


def without_nan(name: str) -> str:
    """Build a select expression for an attribute that replaces NaN with null."""
    return (
        name
        if name in CATEGORICAL_COLUMNS
        else f"CASE WHEN NOT isnan({name}) THEN {name} END AS {name}"
    )


CLEAN_ATTRIBUTES = ", ".join(map(without_nan, ATTRIBUTES))
NULL_COUNT = format_each("({0} IS NULL)::INT", ATTRIBUTES, " + ")
NULL_FLAGS = format_each("({0} IS NULL)::INT AS {0}_isna", NULL_FLAG_COLUMNS)
DENSE_FEATURES = (
    *NUMERIC_COLUMNS,
    "num_null",
    *(f"{name}_isna" for name in NULL_FLAG_COLUMNS),
)
FEATURES = f"{', '.join(DENSE_FEATURES)}, area_hot, gender_hot"

# CTEs for ``training``, ``scoring`` and their union ``customers``, with NaN replaced by null.
CUSTOMERS = f"""
training AS (SELECT 'training' AS source, id, {CLEAN_ATTRIBUTES}, purchase FROM training_rows),
scoring AS (
    SELECT 'scoring' AS source, id, {CLEAN_ATTRIBUTES}, purchase
    FROM scoring_rows AS renamed(id, {", ".join(ATTRIBUTES)}, purchase)),
customers AS (SELECT * FROM training UNION ALL SELECT * FROM scoring)"""

# CTE for ``feed_events``: deduplicated feed events, with NaN replaced by null.
EVENTS = f"""
feed_events AS (SELECT DISTINCT event_id, id, changed_at, {CLEAN_ATTRIBUTES} FROM scoring_feed)"""

# Confusion matrix counts and metrics, aggregated from ``purchase`` and ``prediction``.
CONFUSION = """
    count(*) FILTER (purchase = 1 AND prediction = 1) AS tp,
    count(*) FILTER (purchase = 0 AND prediction = 1) AS fp,
    count(*) FILTER (purchase = 1 AND prediction = 0) AS fn,
    count(*) FILTER (purchase = 0 AND prediction = 0) AS tn,
    coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""

# Ensemble vote aggregates. Expects one ``prediction`` per model in each group.
VOTES = """
    count(prediction)::INT AS n_models,
    (count(*) FILTER (prediction = 1))::INT AS n_yes,
    CASE WHEN n_models > 0 THEN (2 * n_yes >= n_models)::INT END AS vote_majority,
    CASE WHEN n_models > 0 THEN (n_yes > 0)::INT END AS vote_any"""


def imputed_select(table: str, fit_table: str) -> str:
    """Build a SELECT over ``table`` that flags and imputes nulls and applies the salary floor.

    Numeric columns are imputed with the medians of ``fit_table``.
    """
    non_salary_cols = [name for name in NUMERIC_COLUMNS if name != "salary"]
    impute_expr = f"coalesce({{0}}, (SELECT median({{0}}) FROM {fit_table}), 0)"
    return f"""
    SELECT * REPLACE (
        {format_each(impute_expr + " AS {0}", non_salary_cols)}, greatest({impute_expr.format("salary")}, 1796) AS salary)
    FROM (SELECT *, {NULL_COUNT} AS num_null, {NULL_FLAGS} FROM {table})"""


def prepared_cte(table: str, fit_table: str = "training") -> str:
    """Build the ``prepared`` CTE, applying preprocessing fitted on ``fit_table`` to ``table``."""
    z_score = """({0} - (SELECT coalesce(avg({0}), 0) FROM learnt))
        / (SELECT coalesce(nullif(stddev_pop({0}), 0), 1) FROM learnt) AS {0}"""
    one_hot = (
        "CASE WHEN {0} IN (SELECT {0} FROM learnt) THEN '{0}_' || {0} END AS {0}_hot"
    )
    return f"""
learnt AS ({imputed_select(fit_table, fit_table)}),
prepared AS (
    SELECT * REPLACE ({format_each(z_score, SCALED_COLUMNS)}), {format_each(one_hot, CATEGORICAL_COLUMNS)}
    FROM ({imputed_select(table, fit_table)}))"""


def areas(table: str, groups: str, score_col: str) -> str:
    """Build the ``areas`` CTE, which computes ROC AUC per group using the rank-sum formula."""
    return f"""
areas AS (
    SELECT {groups},
        count(*) FILTER (purchase = 1) AS n_positive,
        count(*) FILTER (purchase = 0) AS n_negative,
        CASE WHEN n_positive > 0 AND n_negative > 0
            THEN sum(twice_rank) FILTER (purchase = 1) - n_positive * (n_positive + 1)
        END AS twice_won,
        twice_won / (2 * n_positive * n_negative) AS auc
    FROM (
        SELECT *, rank() OVER rising + count(*) OVER rising AS twice_rank FROM {table}
        WINDOW rising AS (PARTITION BY {groups} ORDER BY {score_col}))
    GROUP BY {groups})"""
