"""Near-duplicate detection based on word shingle similarity.

Documents with identical shingle sets are deduplicated first. Chosen-path trees over MinHash
signatures then group the rest into candidate clusters, and edges are verified against the full
sets. No step enumerates all pairs in a group, and no group has to fit in a single task.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by, struct, to_json

from buycast.functions.sql_text import quoted
from buycast.llm.chosen_path import find_candidate_edges
from buycast.llm.components import connected_components
from buycast.llm.confirmation import JaccardVerifier
from buycast.llm.shingles import summarise
from buycast.llm.texts import sanitised_text, with_computed_columns
from buycast.operators.lookups import join_lookup
from buycast.session import checkpoint_df


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching criteria and tuning parameters for near-duplicate detection.

    Documents are linked if the Jaccard similarity of their sets of ``width``-word shingles is at
    least ``threshold``. ``recall`` determines the number of trees. Comparisons run in batches of
    ``leaf_size`` signatures or about ``block_size`` full sets; neither limits the matches found.
    """

    width: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    leaf_size: int = 256
    block_size: int = 768

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
        if min(self.width, self.leaf_size, self.block_size) < 1:
            raise ValueError("width, leaf_size and block_size must be positive")


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop null ids and keep the minimum row per id. Only rows with duplicate ids are shuffled."""
    docs = docs.filter(col("doc_id").isNotNull())
    duplicate_ids = checkpoint_df(
        docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if not duplicate_ids.count():
        return docs
    unique_docs, duplicate_docs = (
        join_lookup(docs, duplicate_ids, ["doc_id"], ["text"], how)
        for how in ("anti", "semi")
    )
    row = struct(*map(quoted, docs.columns))
    min_row = min_by(row, struct(sanitised_text(), to_json(row))).alias("row")
    return (
        duplicate_docs.groupBy("doc_id")
        .agg(min_row)
        .select("row.*")
        .unionByName(unique_docs)
    )


def _find_candidates(shingle_sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``doc_id``, ``cluster`` and ``n_shingles`` for each near-duplicate candidate."""
    signatures = shingle_sets.select("doc_id", "signature")
    search_params = config.threshold, config.recall, config.leaf_size
    roots = connected_components(find_candidate_edges(signatures, *search_params))
    members = roots.union(roots.select("root", "root").distinct()).toDF(
        "doc_id", "cluster"
    )
    return checkpoint_df(
        members.join(shingle_sets.select("doc_id", "n_shingles"), "doc_id")
    )


def _assign_components(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    docs = docs.select(col("doc_id").cast("long"), "text")
    summary_fn = partial(summarise, width=config.width)
    schema = "n_shingles long, digest binary, signature binary"
    summaries = checkpoint_df(
        with_computed_columns(docs, sanitised_text(), summary_fn, schema).drop("text")
    )
    shingle_sets = checkpoint_df(
        summaries.filter("n_shingles > 0")
        .groupBy("digest", "signature", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )
    threshold = Fraction(config.threshold).limit_denominator()
    verifier = JaccardVerifier(config.width, threshold, config.block_size)
    roots = verifier.roots(_find_candidates(shingle_sets, config), docs)
    digest_roots = checkpoint_df(
        shingle_sets.join(roots.toDF("doc_id", "root"), "doc_id", "left")
        .filter("copies > 1 OR root IS NOT NULL")
        .select("digest", coalesce("root", "doc_id").alias("root"))
    )
    component_id = coalesce("root", "doc_id")
    return join_lookup(
        summaries.drop("signature"), digest_roots, ["digest"], ["doc_id"]
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``kept`` for each ``doc_id``.

    ``component_id`` is the smallest id in the document's connected component. Null texts and
    texts without words never match, and a text shorter than a shingle counts as a single shingle.
    Duplicate ids keep their minimum text, and null ids are dropped. Other columns are ignored.
    """
    return _assign_components(_deduplicate_by_id(docs.select("doc_id", "text")), config)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the row with the smallest id in each group from ``near_duplicate_groups``."""
    unique_docs = _deduplicate_by_id(docs)
    ids_to_drop = checkpoint_df(
        _assign_components(unique_docs, config).filter("NOT kept").select("doc_id")
    )
    deduplicated = join_lookup(unique_docs, ids_to_drop, ["doc_id"], ["doc_id"], "anti")
    return deduplicated.select(*map(quoted, docs.columns))
