"""Corpus queries that apply the operators' production settings to a directory of Parquet tables.

Queries that can be expressed in SQL have an equivalent DuckDB statement for cross-checking.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, sha2, size

from buycast.llm import language, mixing, neighbours, quality, tokens, toxicity
from buycast.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from buycast.llm.training import held_out, labelled_texts
from buycast.sources.tables import read_repartitioned, read_table

# Holdout splits as (number of folds, index of the held-out fold).
LANGUAGE_HOLDOUT = (4, 2)
QUALITY_HOLDOUT = (4, 2)
TOXICITY_HOLDOUT = (5, 0)

MIXTURE = mixing.Mixture(mixing.round_robin_weights([3, 1, 2]), scale=1.5, max_epochs=2)
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from ``data_dir``."""
    return read_repartitioned(spark, data_dir, "documents", "doc_id")


def train_language_profiles(docs: DataFrame) -> language.LanguageProfiles:
    """Fit language profiles on the training split of ``docs``."""
    return language.fit_profiles(docs.filter(~held_out(*LANGUAGE_HOLDOUT)))


def language_min_score(docs: DataFrame, profiles: language.LanguageProfiles) -> Column:
    """Fit the minimum score for text in a known language on the training split of ``docs``."""
    return language.fit_min_score(docs.filter(~held_out(*LANGUAGE_HOLDOUT)), profiles)


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on the labelled documents in the training split."""
    docs = read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    train_labels = labels.filter(~held_out(*QUALITY_HOLDOUT))
    return quality.fit_quality(labelled_texts(docs, train_labels, "quality"))


def with_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and SHA-256 digests of the ids and the decoded text."""
    encoded = tokens.encode_and_decode(
        docs, tokens.Tokenizer.load(VOCABULARY_FILE, tokenizer_dir)
    )
    summary_columns = {
        "n_tokens": size("token_ids").cast("long"),
        "ids_sha256": sha2(
            array_join(col("token_ids").cast("array<string>"), " "), 256
        ),
        "decoded_sha256": sha2("decoded", 256),
    }
    return encoded.withColumns(summary_columns).drop("decoded")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted language, score and holdout flag for each document."""
    docs = read_documents(spark, data_dir)
    predictions = language.identify_languages(docs, train_language_profiles(docs))
    is_held_out = held_out(*LANGUAGE_HOLDOUT).alias("held_out")
    return predictions.select("doc_id", is_held_out, "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, prediction and holdout flag."""
    docs = read_documents(spark, data_dir)
    scored = quality.score_quality(docs, train_quality_model(spark, data_dir))
    is_held_out = held_out(*QUALITY_HOLDOUT).alias("held_out")
    return scored.select("doc_id", is_held_out, "score", "predicted")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, prediction and holdout flag."""
    docs = read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    is_held_out = held_out(*TOXICITY_HOLDOUT)
    model = toxicity.fit_toxicity(
        docs, labelled_texts(docs, labels.filter(~is_held_out), "toxic")
    )
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using two-word shingles."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), SimilarityConfig(width=2)
    )


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', one, two) AS shingle
    FROM (SELECT doc_id, len(w) AS n, unnest(w) AS one, unnest(w[2:]) AS two FROM words)
    WHERE two IS NOT NULL OR n = 1
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)
), reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT r.doc_id, l.other FROM reachable r JOIN links l ON l.one = r.other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM reachable JOIN sizes USING (doc_id)
GROUP BY doc_id, n
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner-product neighbours of every 20th embedding, quantised to 1/64."""
    vectors = neighbours.quantise_vectors(
        read_table(spark, data_dir, "embeddings"), scale=64
    )
    return neighbours.top_neighbours(
        vectors.filter(col("vec_id") % 20 == 0), vectors, k=20
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 20
"""


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests for verifying the tokenizer round trip."""
    encoded = with_tokens(read_documents(spark, data_dir))
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the production mixture samples from each document."""
    plan = mixing.plan_mixture(read_documents(spark, data_dir), MIXTURE)
    return plan.select("doc_id", "size", "source_size", "target", "taken")
