"""Queries that find the best candidates and early stopping rounds in logged tuning runs."""

from pyspark.sql import DataFrame, SparkSession

from buycast.operators import idle_candidates, search_logs
from buycast.plans import sql_parts as sql
from buycast.sources.tables import read_tables


def _read_candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = read_tables(
        spark, data_dir, "search_candidates", "fold_scores", "training_rows"
    )
    return search_logs.candidate_scores(*tables)


def cv_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's mean validation F1 score, or null if it did not finish all folds."""
    return _read_candidate_scores(spark, data_dir).select(
        "candidate_id", "search_name", "folds_done", "mean_f1", "std_f1"
    )


CV_RESULTS_SQL = f"""
WITH per_fold AS (
    SELECT candidate_id, fold, {sql.CONFUSION}
    FROM (
        SELECT DISTINCT candidate_id, fold, id, purchase, (probability > 0.5)::INT AS prediction
        FROM fold_scores JOIN training_rows USING (id) JOIN search_candidates USING (candidate_id)
        WHERE NOT isnan(probability) AND purchase IN (0, 1) AND fold BETWEEN 0 AND folds - 1)
    GROUP BY candidate_id, fold)
SELECT candidate_id, search_name, count(f1)::INT AS folds_done,
    CASE WHEN folds_done = folds THEN avg(f1) END AS mean_f1,
    CASE WHEN folds_done = folds THEN stddev_pop(f1) END AS std_f1
FROM search_candidates LEFT JOIN per_fold USING (candidate_id)
GROUP BY candidate_id, search_name, folds"""


def best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best hyperparameters for each logged search."""
    return search_logs.search_winners(_read_candidate_scores(spark, data_dir))


BEST_CANDIDATE_SQL = f"""
SELECT search_name,
    CASE WHEN mean_f1 IS NOT NULL THEN r.candidate_id END AS candidate_id,
    CASE WHEN mean_f1 IS NOT NULL THEN c.settings END AS settings,
    mean_f1, (count(mean_f1) OVER (PARTITION BY search_name))::INT AS n_finished
FROM ({CV_RESULTS_SQL}) r JOIN search_candidates c USING (candidate_id, search_name)
QUALIFY 1 = row_number() OVER (
    PARTITION BY search_name ORDER BY round(mean_f1, 10) DESC NULLS LAST, r.candidate_id)"""


def idle_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag candidates with ineffective hyperparameters or the same scores as an earlier one."""
    candidates_df, fold_scores_df = read_tables(
        spark, data_dir, "search_candidates", "fold_scores"
    )
    return idle_candidates.report_ineffective_settings(candidates_df, fold_scores_df)


_SETTING = """CASE WHEN json_type(parsed, '$.{0}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    THEN (parsed ->> '$.{0}')::DOUBLE END AS {0}"""
IDLE_SETTINGS_SQL = f"""
WITH sets AS (
    SELECT candidate_id, list([id::TEXT, fold::TEXT, probability::TEXT] ORDER BY id) AS scores
    FROM (SELECT DISTINCT * FROM fold_scores WHERE NOT isnan(probability)) GROUP BY candidate_id),
known AS (
    SELECT *, try_cast(settings AS JSON) AS parsed, {sql.format_each(_SETTING, idle_candidates.SETTINGS)}
    FROM search_candidates LEFT JOIN sets USING (candidate_id))
SELECT candidate_id, search_name,
    coalesce(depth > 0 AND leaves > pow(2, depth), false) AS idle_leaves,
    coalesce(bagging_fraction < 1 AND coalesce(bagging_freq, 0) = 0, false) AS idle_bagging,
    cat_smooth IS NOT NULL AS idle_smoothing, coalesce(len(scores), 0) AS n_scores,
    (SELECT min(candidate_id) FROM known earlier
        WHERE earlier.search_name = known.search_name AND earlier.scores = known.scores
            AND earlier.candidate_id < known.candidate_id) AS same_as
FROM known"""


def boosting_auc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-validated AUC after every round of each logged boosting run."""
    margins_df, customers_df = read_tables(
        spark, data_dir, "round_margins", "training_rows"
    )
    return search_logs.logged_auc_curves(margins_df, customers_df)


BOOSTING_AUC_CURVE_SQL = f"""
WITH elements AS (
    SELECT run_name, fold, purchase, unnest(margins) AS margin,
        generate_subscripts(margins, 1)::INT AS round_no
    FROM (SELECT DISTINCT * FROM round_margins) JOIN training_rows USING (id)
    WHERE purchase IN (0, 1)),
usable AS (SELECT * FROM elements WHERE NOT isnan(margin)),
{sql.areas("usable", "run_name, round_no, fold", "margin")}
SELECT run_name, round_no, count(*)::INT AS n_folds, avg(auc) AS auc_mean,
    stddev_pop(auc) AS auc_std
FROM areas WHERE auc IS NOT NULL GROUP BY run_name, round_no"""


def early_stopping_round(
    spark: SparkSession, data_dir: str, patience: int = search_logs.PATIENCE
) -> DataFrame:
    """Find the early stopping round and the best round for each logged boosting run."""
    return search_logs.stopping_points(boosting_auc_curve(spark, data_dir), patience)


EARLY_STOPPING_ROUND_SQL = f"""
WITH curve AS MATERIALIZED ({BOOSTING_AUC_CURVE_SQL}),
tracked AS (
    SELECT run_name, best.round_no AS best_round, best.auc_mean AS best_auc,
        here.round_no AS stop_round, here.round_no - best.round_no >= 50 AS stopped_early
    FROM curve here JOIN curve best USING (run_name) WHERE best.round_no <= here.round_no
    QUALIFY 1 = row_number() OVER (
        PARTITION BY run_name, here.round_no ORDER BY round(best.auc_mean, 10) DESC, best.round_no))
SELECT * FROM tracked
QUALIFY 1 = row_number() OVER (
    PARTITION BY run_name
    ORDER BY stopped_early DESC, CASE WHEN stopped_early THEN stop_round ELSE -stop_round END)"""
