"""A five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage consumes the output of the previous one. All but the last preserve their input columns,
so caller columns are never confused with a stage's internal columns. Empty input produces empty
output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from buycast.functions.sql_text import quoted
from buycast.llm import queries
from buycast.llm.language import identify_languages, is_identified
from buycast.llm.mixing import mix_sources
from buycast.llm.near_duplicates import drop_near_duplicates
from buycast.llm.quality import score_quality
from buycast.session import build_session
from buycast.sources.storage import resolve_output_dir, write_table


def _packed(docs: DataFrame, *input_columns: str) -> DataFrame:
    """Select ``input_columns`` and nest the full row in a ``row`` struct to avoid name collisions."""
    return docs.select(*input_columns, struct(*map(quoted, docs.columns)).alias("row"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or fail the quality classifier trained on ``labels``."""
    scored = score_quality(
        _packed(docs, "text"), queries.train_quality_model(spark, sf_dir)
    )
    return scored.filter("predicted = 1").select("row.*")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages in ``docs``.

    Each language's threshold is learnt from the scores of its own documents. A null ``lang`` only
    excludes a document from training. If no language profile can be trained, nothing is dropped.
    """
    profiles = queries.train_language_profiles(docs)
    if not profiles.languages:
        return docs
    identified = identify_languages(_packed(docs, "text"), profiles)
    min_score = queries.language_min_score(docs, profiles)
    return identified.filter(is_identified(min_score)).select("row.*")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% five-word shingle similarity).

    Rows are deduplicated by id, null ids are dropped, and documents with no words are all kept.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, downsample and truncate documents to give each source its target share of words.

    Null counts as a separate source. Documents with no words are dropped, and ``n_chars`` is
    recomputed.
    """
    rows = _packed(docs, "doc_id", "source", "text")
    mixed = mix_sources(
        rows.withColumn("row", col("row").dropFields("text")), queries.MIXTURE
    )
    mixed = mixed.select("row.*", "text").withColumn(
        "n_chars", length("text").cast("long")
    )
    return mixed.select(*map(quoted, docs.columns))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its token ids, plus digests of the ids and the decoded text.

    All rows are kept, including duplicates. Null or empty text produces no tokens.
    """
    return queries.with_tokens(docs).drop("text")


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_copies),
    ("mixing", mix_to_weights),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result under its stage's name in ``output``."""
    output = resolve_output_dir(spark, output)
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), output, name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="Turn documents into a tokenised training mix."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder that gets one table per stage")
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    args = parser.parse_args(argv)

    spark = build_session(args.local)
    output = resolve_output_dir(spark, args.output)
    run(spark, args.data_dir, output)
    for name, _ in STAGES:
        print(name, spark.read.parquet(f"{output}/{name}").count())


if __name__ == "__main__":
    main()
