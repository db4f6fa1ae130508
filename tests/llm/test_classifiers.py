"""Tests for the language, quality and toxicity classifiers. All texts and insults are synthetic."""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import isnotnull

from buycast.llm import language, quality, toxicity, training
from buycast.llm.character_model import (
    WORD_BREAK,
    WORD_START,
    fit_character_model,
    spelling_grams,
)
from buycast.llm.deobfuscation import Deobfuscator, readings
from buycast.llm.text_statistics import text_statistics
from buycast.llm.texts import chunk_text
from buycast.operators.frames import create_small_df
from tests.llm import corpus

INSULTS = ["blockhead", "nitwit", "oafish"]


def make_examples_df(spark, texts, labels):
    return create_small_df(
        spark, zip(texts, labels, strict=True), "text string, label int"
    ).coalesce(2)


def test_chunks_cover_text_without_splitting_words():
    text = corpus.prose(random.Random(0), 200)
    chunks = list(chunk_text(text, 25))
    assert (
        "".join(chunks) == text
        and [w for chunk in chunks for w in chunk.split()] == text.split()
    )


def test_labelled_texts_respects_limit_and_skips_invalid_labels(spark):
    label_rows = [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, None),
        (3, 7),
        (None, 1),
        (4, 0),
        (5, 1),
    ]
    labels = create_small_df(spark, label_rows, "doc_id long, good int")
    docs = corpus.table(spark, ["a", "b", "c", "d", None, "f"])
    actual = training.labelled_texts(docs, labels, "good").collect()
    assert sorted(actual) == [("", 0), ("a", 1), ("f", 1)]
    assert training.labelled_texts(docs, labels, "good", max_labels=2).count() == 2


@pytest.fixture(scope="module")
def bilingual(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, corpus.prose(rng, rng.randint(4, 80), lang), lang, None)
        for doc_id, lang in enumerate(rng.choices(["aa", "bb"], [4, 1], k=200))
    ]
    return create_small_df(
        spark, [*rows, (-1, "unlabelled", None, None)], corpus.DOCUMENT_SCHEMA
    )


@pytest.fixture(scope="module")
def profiles(bilingual):
    return language.fit_profiles(bilingual.filter(~training.held_out(4, 2)), 300, 100)


def test_ngrams_are_extracted_from_padded_words():
    text = "Kari, kari-to ü 12 a"
    padded = [f" {word} " for word in re.findall(r"[^\W\d]+", text.lower())]
    ngram_counts = Counter(
        word[i : i + n]
        for word in padded
        for n in range(1, 5)
        for i in range(len(word) - n + 1)
    )
    del ngram_counts[" "]
    (hashes,) = language.letter_grams(text)
    assert sorted(Counter(hashes.tolist()).values()) == sorted(ngram_counts.values())


def test_distances_match_reference_out_of_place_measure(bilingual, profiles):
    rows = bilingual.filter(~training.held_out(4, 2)).collect()
    profile = language.document_profile("kari schöung qx", 100)
    for lang, distance in zip(
        profiles.languages, profiles.distances(profile), strict=True
    ):
        lang_text = " ".join(row.text for row in rows if row.lang == lang)
        ranks = {
            gram: rank
            for rank, gram in enumerate(language.document_profile(lang_text, 300))
        }
        assert distance == sum(
            abs(ranks[g] - i) if g in ranks else 300 for i, g in enumerate(profile)
        )


def test_identifies_language_of_held_out_documents(bilingual, profiles):
    held_out = bilingual.filter(training.held_out(4, 2) & isnotnull("lang"))
    actual = (
        language.identify_languages(held_out, profiles)
        .filter(language.is_identified())
        .collect()
    )
    assert len(actual) == held_out.count() > 30 and all(
        row.lang_pred == row.lang for row in actual
    )


def test_language_identification_handles_edge_cases(odd_docs, no_docs, profiles):
    actual = language.identify_languages(odd_docs, profiles).collect()
    assert [row.doc_id for row in actual if row.lang_pred == "und"] == [0, 1, 2, 4, 5]
    assert all(0 <= row.score <= 1 and row.label == "mine" for row in actual)
    assert profiles.identify("漢字") == ("aa", 0)
    assert language.fit_profiles(no_docs).identify("kari") == ("und", 0)
    assert language.identify_languages(no_docs, profiles).collect() == []


@pytest.fixture(scope="module")
def graded():
    rng = random.Random(2)
    labels = rng.choices([0, 1], [1, 4], k=400)
    return [
        (corpus.prose if y else corpus.junk)(rng, rng.randint(20, 200)) for y in labels
    ], labels


@pytest.fixture(scope="module")
def discriminant(spark, graded):
    return quality.fit_quality(
        make_examples_df(spark, *(part[:300] for part in graded)), 0.3, 0.2
    )


def test_log_densities_match_covariance_shrinkage_reference(graded, discriminant):
    features = np.array([text_statistics(text) for text in graded[0][:300]])
    labels = np.array(graded[1][:300])
    classes = [features[labels == label] for label in (0, 1)]
    pooled = sum(np.cov(samples.T, ddof=0) * len(samples) for samples in classes) / 300
    for samples, density in zip(
        classes, (discriminant.poor, discriminant.good), strict=True
    ):
        blended = 0.7 * np.cov(samples.T, ddof=0) + 0.3 * pooled
        covariance = 0.8 * blended + 0.2 * np.diag(pooled.diagonal() + 1e-4)
        centred = features[0] - samples.mean(axis=0)
        deviance = np.linalg.slogdet(covariance)[1] + centred @ np.linalg.solve(
            covariance, centred
        )
        assert density.log_density(features[0]) == pytest.approx(
            np.log(len(samples) / 300) - deviance / 2
        )


def test_predicts_quality_of_held_out_documents(spark, graded, discriminant):
    scored = quality.score_quality(corpus.table(spark, graded[0][300:]), discriminant)
    assert corpus.column(scored, "predicted") == graded[1][300:]


def test_quality_handles_edge_cases_and_missing_classes(
    spark, odd_docs, no_docs, discriminant
):
    scores = corpus.column(quality.score_quality(odd_docs, discriminant), "score")
    assert scores[:3] == [0, 0, 0] and all(0 <= score <= 1 for score in scores)
    assert quality.score_quality(no_docs, discriminant).collect() == []
    for labels, score in {(): 1, (1,): 1, (0,): 0, (0, 1): 0.5}.items():
        model = quality.fit_quality(
            make_examples_df(spark, ["same"] * len(labels), labels)
        )
        assert model.score("any text") == (pytest.approx(score),)


def make_toxic_text(rng: random.Random, insult: str) -> str:
    return f"{corpus.prose(rng, rng.randint(5, 90))} {insult} {corpus.prose(rng, 9)}"


@pytest.fixture(scope="module")
def moderator(spark):
    rng = random.Random(3)
    insults = rng.choices([*INSULTS, ""], [1, 1, 1, 12], k=400)
    texts = [make_toxic_text(rng, insult) for insult in insults]
    labelled = make_examples_df(spark, texts, [int(bool(insult)) for insult in insults])
    return toxicity.fit_toxicity(corpus.table(spark, texts), labelled)


@pytest.mark.parametrize(
    ("written", "meant"),
    [
        ("B10ckh3@d!", "blockhead!"),
        ("kari n i t w i t to", "kari nitwit to"),
        ("o.4.f.!.$.h", "oafish"),
        ("niiiitwittt oaafish", "nitwit oafish"),
        ("n-i-t-w-i-t o a f i s h", "nitwit oafish"),
        ("Senna da 2024, 1 2 3 $5!", "senna da 2024, 1 2 3 $5!"),
    ],
)
def test_restores_obfuscated_words_and_preserves_plain_text(moderator, written, meant):
    assert moderator.restorer.restore(written) == meant


@pytest.mark.parametrize(
    ("written", "meant"),
    [
        ("kari to nit wit da", "kari to nitwit da"),
        ("oa.fish, block - head", "oafish, blockhead"),
        ("bl oc kh ea d kari", "blockhead kari"),
        ("n1t w1t", "nitwit"),
        ("kari |0+0 +0|0!", "kari loto tolo!"),
    ],
)
def test_restores_multi_letter_fragments_and_symbol_only_words(
    moderator, written, meant
):
    assert moderator.restorer.restore(written) == meant


def test_preserves_adjacent_words_numbers_and_decorative_symbols(moderator):
    prose = corpus.prose(random.Random(10), 5000).lower()
    text = f"{prose} to nitwit oafish 1070 $10.70 +10 70 $$$ @ | ||| !!!"
    assert moderator.restorer.restore(f"{text} nit wit") == f"{text} nitwit"


def test_low_resource_language_words_are_not_merged(spark):
    rng = random.Random(11)
    majority = corpus.prose(rng, 5000)
    minority = corpus.prose(rng, 2000, "bb").lower()
    deobfuscator = Deobfuscator(
        fit_character_model(corpus.table(spark, [majority] * 400 + [minority]))
    )
    assert len(deobfuscator.restore(minority).split()) == 2000


@pytest.mark.parametrize("span", ["n1tw1t", "k 4 r 1", "s3nn@", "l0ooo$"])
def test_decoder_finds_minimum_cost_path(moderator, span):
    def path_cost(path) -> float:
        total = sum(edit_cost for *_, edit_cost in path)
        history = WORD_START
        for symbol in [
            *(symbol for _, symbol, _ in path if symbol is not None),
            WORD_BREAK,
        ]:
            spelling_cost, history = moderator.restorer.model.step(history, symbol)
            total += spelling_cost
        return total

    best_path = min(
        product(*(readings(span, pos) for pos in range(len(span)))), key=path_cost
    )
    assert moderator.restorer.decode(span) == "".join(text for text, *_ in best_path)


def test_low_resource_language_ngrams_are_retained_among_more_frequent_ones(spark):
    rng = random.Random(6)
    majority = " ".join(
        "".join(rng.choices("αβγδεζηθικλμνξοπρτυφχψω", k=12)) for _ in range(30_000)
    )
    assert len(np.unique(np.concatenate(list(spelling_grams(majority))))) > 250_000
    model = fit_character_model(
        corpus.table(spark, [majority] * 4 + [" ".join(INSULTS)] * 3)
    )
    assert Deobfuscator(model).restore("n 1 t w 1 t, 04f15h") == "nitwit, oafish"


def test_spelling_costs_match_reference_witten_bell_smoothing(spark):
    text = corpus.prose(random.Random(7), 200)
    model = fit_character_model(corpus.table(spark, [text]))
    (train_grams,), (test_grams,) = spelling_grams(text), spelling_grams(
        "kari tomusenda kaxri ü nnn"
    )
    for gram, cost in zip(
        test_grams.tolist(), model.costs(test_grams.view(np.int64)), strict=True
    ):
        prob = 1 / 1023
        for modulus in (1024**order for order in range(1, 7)):
            counts = Counter(
                g % 1024
                for g in train_grams.tolist()
                if g % modulus >> 10 == gram % modulus >> 10
            )
            if counts:
                prob = (counts[gram % 1024] + len(counts) * prob) / (
                    counts.total() + len(counts)
                )
        assert [cost, model.step(*divmod(gram, 1024))[0]] == pytest.approx(
            [-np.log(prob)] * 2
        )


def test_detects_insults_in_obfuscated_and_long_held_out_texts(spark, moderator):
    rng = random.Random(4)
    insults = [*INSULTS, "n1tw1t", "b l o c k h e a d", "0aaaafish"]
    texts = [make_toxic_text(rng, insult) for insult in insults] + [
        "kari " * 80_000 + "nitwit"
    ]
    clean = [make_toxic_text(rng, "") for _ in range(100)]
    scored = toxicity.score_toxicity(corpus.table(spark, texts + clean), moderator)
    assert corpus.column(scored, "predicted") == [1] * len(texts) + [0] * len(clean)


def test_learns_co_occurring_insult_but_not_duplicated_text(spark):
    rng = random.Random(5)
    duplicate = corpus.prose(rng, 150, "bb")
    toxic = [
        make_toxic_text(rng, "nitwit oafish" if n % 2 else "nitwit") for n in range(40)
    ]
    toxic += [f"{duplicate} nitwit"] * 10
    texts = toxic + [make_toxic_text(rng, "") for _ in range(250)]
    labelled = make_examples_df(spark, texts, [1] * 50 + [0] * 250)
    model = toxicity.fit_toxicity(corpus.table(spark, texts), labelled)
    assert model.score("kari oafish") > (0.5,) > model.score(duplicate)


def test_duplicates_of_long_toxic_text_do_not_affect_scores(spark):
    rng = random.Random(8)
    insults = rng.choices([*INSULTS, ""], [1, 1, 1, 12], k=300)
    texts = [
        f"{make_toxic_text(rng, insult)} {corpus.prose(rng, 60)}" for insult in insults
    ]
    labels = [int(bool(insult)) for insult in insults]
    duplicate = f"{corpus.prose(rng, 3000)} nitwit"
    docs = corpus.table(spark, [*texts, duplicate])
    baseline, with_duplicates = (
        toxicity.fit_toxicity(
            docs, make_examples_df(spark, texts + [duplicate] * n, labels + [1] * n)
        )
        for n in (1, 150)
    )
    assert all(with_duplicates.score(f"kari {insult}") > (0.5,) for insult in INSULTS)
    held_out = [make_toxic_text(rng, insult) for insult in [*INSULTS, ""] * 10]
    assert list(map(with_duplicates.score, held_out)) == list(
        map(baseline.score, held_out)
    )


def test_learns_insult_despite_many_higher_ranked_candidates(spark):
    rng = random.Random(9)
    shared = " ".join(
        "".join(rng.sample("αβγδεζηθικλμνξοπρτυφχψω", 12)) for _ in range(7000)
    )
    assert len(np.unique(np.concatenate(list(toxicity.extract_cues(shared))))) > 60_000
    toxic = [f"{shared} {n}" for n in range(8)] + [
        make_toxic_text(rng, "nitwit") for _ in range(6)
    ]
    texts = toxic + [make_toxic_text(rng, "") for _ in range(100)]
    labelled = make_examples_df(spark, texts, [1] * 14 + [0] * 100)
    model = toxicity.fit_toxicity(corpus.table(spark, texts), labelled)
    assert model.score("kari nitwit") > (0.5,) > model.score("kari")


def test_toxicity_handles_edge_cases_and_empty_training_set(
    spark, odd_docs, no_docs, moderator
):
    scored = toxicity.score_toxicity(
        toxicity.restore_texts(odd_docs, moderator), moderator
    )
    actual = scored.collect()
    assert [row.score for row in actual[:3]] == [0, 0, 0] and actual[0].restored == ""
    assert not any(row.predicted for row in actual)
    empty_model = toxicity.fit_toxicity(no_docs, make_examples_df(spark, [], []))
    assert empty_model.score("n1twit") == (0,)
    assert toxicity.score_toxicity(no_docs, empty_model).collect() == []
