"""Detection of ineffective settings and redundant candidates in logged hyperparameter searches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    count,
    lit,
    nullif,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from buycast.operators.lookups import join_lookup
from buycast.operators.score_logs import filter_successful_scores
from buycast.schema import ID
from buycast.session import checkpoint_df

# Keys in a logged candidate's settings that can be ineffective or make another setting ineffective.
SETTINGS = ("depth", "leaves", "bagging_fraction", "bagging_freq", "cat_smooth")


def _numeric_setting(key: str) -> Column:
    """Extract a top-level number from the ``settings`` JSON object, or null if there is none."""
    # Spark's parser stops after the first value. Wrap the JSON in an array to detect trailing content.
    json_array = try_parse_json(concat(lit("["), "settings", lit("]")))
    is_single_value = try_variant_get(json_array, "$[1]", "variant").isNull()
    value = try_variant_get(json_array, f"$[0].{key}", "variant")
    is_number = schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return when(is_single_value & is_number, value.cast("double"))


def _hash_candidate_scores(fold_scores_df: DataFrame) -> DataFrame:
    """Compute ``n_scores`` and an order-independent 128-bit ``digest`` of each candidate's scores."""
    scores_df = (
        filter_successful_scores(fold_scores_df)
        .select("candidate_id", ID, "fold", "probability")
        .distinct()
    )
    row_hashes = [xxhash64(lit(seed), ID, "fold", "probability") for seed in range(2)]
    digest = array(
        *(F.sum(row_hash.cast("decimal(38,0)")) for row_hash in row_hashes)
    ).alias("digest")
    return scores_df.groupBy("candidate_id").agg(count("*").alias("n_scores"), digest)


def report_ineffective_settings(
    candidates_df: DataFrame, fold_scores_df: DataFrame
) -> DataFrame:
    """Report three ineffective-setting flags, ``n_scores`` and ``same_as`` for each candidate.

    The flags mark a leaf limit above ``2 ** depth``, a bagging fraction without a bagging
    frequency, and categorical smoothing. ``same_as`` is the first earlier candidate in the same
    search with identical held-out scores, or null if there is none or the candidate has no scores.
    """
    depth, leaves, bagging_fraction, bagging_freq, cat_smooth = map(
        _numeric_setting, SETTINGS
    )
    warning_flags = {
        "idle_leaves": (depth > 0) & (leaves > F.pow(lit(2), depth)),
        "idle_bagging": (bagging_fraction < 1) & (coalesce(bagging_freq, lit(0)) == 0),
        "idle_smoothing": cat_smooth.isNotNull(),
    }
    flagged_df = checkpoint_df(
        candidates_df.join(
            _hash_candidate_scores(fold_scores_df), "candidate_id", "left"
        )
        .withColumns(warning_flags)
        .fillna({"n_scores": 0, **dict.fromkeys(warning_flags, False)})
    )
    duplicate_keys = ["search_name", "n_scores", "digest"]
    first_candidates_df = flagged_df.groupBy(*duplicate_keys).agg(
        F.min("candidate_id").alias("first")
    )
    return join_lookup(
        flagged_df, first_candidates_df, duplicate_keys, ["candidate_id"]
    ).select(
        "candidate_id",
        "search_name",
        *warning_flags,
        "n_scores",
        nullif("first", "candidate_id").alias("same_as"),
    )
