"""Test the corpus queries against their reference SQL, and the pipeline end to end."""

import hashlib
import random

import duckdb
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from buycast.llm import queries
from buycast.operators.frames import create_small_df
from tests import support
from tests.llm import corpus


@pytest.mark.parametrize(
    ("query", "statement", "table"),
    [
        (queries.near_duplicates, queries.NEAR_DUPLICATES_SQL, "documents"),
        (queries.nearest_vectors, queries.NEAREST_VECTORS_SQL, "embeddings"),
    ],
    ids=["near duplicates", "nearest vectors"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement, table):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(statement).fetchall()
    support.assert_same_rows(query(spark, sample_dir).collect(), expected)


def write_tables(spark, data_dir, rows, labels):
    docs = create_small_df(spark, rows, corpus.DOCUMENT_SCHEMA)
    docs = corpus.with_clashing_columns(
        docs.withColumn("n_chars", length("text").cast("long"))
    )
    docs.coalesce(2).write.parquet(f"{data_dir}/documents.parquet")
    labels_df = create_small_df(spark, labels, "doc_id long, quality int")
    labels_df.coalesce(1).write.parquet(f"{data_dir}/labels.parquet")
    return docs


def test_pipeline_applies_every_stage(spark, tmp_path, output, tokenizer):
    rng = random.Random(0)
    langs = rng.choices(["aa", "bb"], k=120)
    clean = [
        (n, corpus.prose(rng, rng.randint(80, 200), lang), lang, lang)
        for n, lang in enumerate(langs)
    ]
    clean.append((120, corpus.prose(rng, 120), None, None))
    junk = [(200 + n, corpus.junk(rng, 100), "aa", "aa") for n in range(40)]
    to_greek = str.maketrans("adeiklmnoprstuvDKLMNPRSTV", "αδειλκμνοπρστυφΔΛΚΜΝΠΡΣΤΦ")
    edge_cases = [
        (300, clean[0][1], *clean[0][2:]),
        (301, clean[1][1] + " kari", *clean[1][2:]),
        (302, corpus.prose(rng, 120).translate(to_greek), None, "aa"),
        (303, None, None, None),
        (None, "", "aa", "aa"),
        clean[2],
    ]
    labels = [(row[0], 1) for row in clean] + [(row[0], 0) for row in junk]
    docs = write_tables(spark, tmp_path, clean + junk + edge_cases, labels)
    result = corpus_pipeline.run(spark, str(tmp_path), output).collect()

    stages = [
        spark.read.parquet(f"{output}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage.dtypes == docs.dtypes for stage in stages)
    quality_filtered, language_filtered, deduplicated, mixed = (
        stage.collect() for stage in stages
    )
    clean_ids = [row[0] for row in clean]
    assert sorted(row.doc_id for row in quality_filtered) == sorted(
        [*clean_ids, 2, 300, 301, 302]
    )
    assert sorted(row.doc_id for row in language_filtered) == sorted(
        [*clean_ids, 2, 300, 301]
    )
    assert sorted(row.doc_id for row in deduplicated) == clean_ids
    words_before, words_after = (
        sum(len(row.text.split()) for row in rows) for rows in (deduplicated, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=2)
    assert all(row.n_chars == len(row.text) for row in mixed)

    decoded = sorted(
        (r.doc_id, tokenizer.decode(r.token_ids), r.decoded_sha256) for r in result
    )
    assert decoded == sorted(
        (row.doc_id, row.text, hashlib.sha256(row.text.encode()).hexdigest())
        for row in mixed
    )


def test_language_filter_drops_gibberish_and_unknown_languages_but_keeps_short_texts(
    spark,
):
    # Both the prose and the gibberish are synthetic.
    rng = random.Random(1)
    labelled = [(corpus.prose(rng, rng.randint(20, 200)), "aa") for _ in range(100)]
    short = [(corpus.prose(rng, n_words), None) for n_words in (1, 2, 3, 5, 8) * 4]
    unknown_lang = [(corpus.prose(rng, 60, "bb"), None) for _ in range(20)]
    alphabet = "abcdefghijklmnopqrstuvwxyz     "
    gibberish = [("".join(rng.choices(alphabet, k=300)), None) for _ in range(20)]
    rows = [
        (n, *row, "web")
        for n, row in enumerate(labelled + short + unknown_lang + gibberish)
    ]
    docs = create_small_df(spark, rows, corpus.DOCUMENT_SCHEMA).coalesce(2)
    filtered = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert corpus.column(filtered, "doc_id") == list(range(len(labelled + short)))


def test_language_filter_keeps_all_documents_when_none_are_labelled(spark, odd_docs):
    unlabelled = odd_docs.withColumn("lang", lit(None).cast("string"))
    assert (
        corpus_pipeline.keep_known_languages(spark, unlabelled, "").count()
        == odd_docs.count()
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path, tokenizer):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_cli_reports_row_count_per_stage(spark, sample_dir, output, tokenizer, capsys):
    corpus_pipeline.main([sample_dir, output])
    row_counts = {
        name: int(n) for name, n in map(str.split, capsys.readouterr().out.splitlines())
    }
    assert list(row_counts) == [name for name, _ in corpus_pipeline.STAGES]
    assert (
        row_counts["quality"]
        >= row_counts["language"]
        > row_counts["near_duplicates"]
        > 0
    )
    assert row_counts["tokens"] == row_counts["mixing"] > row_counts["near_duplicates"]
