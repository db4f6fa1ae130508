"""Language identification using rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams in rank order. Each document is assigned the
language whose profile has the smallest out-of-place distance from the document's profile.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    create_map,
    desc,
    isnotnull,
    lit,
    pmod,
    row_number,
)

from buycast.llm.arrays import (
    GOLDEN_RATIO_64,
    merge_value_counts,
    lookup_indices,
    count_values,
)
from buycast.llm.texts import (
    chunk_text,
    letter_codes,
    sanitised_text,
    with_computed_columns,
)
from buycast.llm.training import count_keys

UNDETERMINED = "und"
MAX_LANGUAGES = 4096

_MAX_NGRAM_LENGTH = 4
_N_SHARDS = 32
_LETTER = regex.compile(r"\p{L}")


def letter_grams(text: str) -> Iterator[np.ndarray]:
    """For each text chunk, yield the 1- to 4-gram hashes of its words, padded at both ends."""
    for chunk in chunk_text(text):
        codes = letter_codes(chunk)
        is_letter = codes != 0
        hashes = symbols = codes + 1
        ngrams = [hashes[is_letter]]
        in_word = np.ones(len(codes) - 1, bool)
        for offset in range(1, _MAX_NGRAM_LENGTH):
            hashes = hashes[:-1] * GOLDEN_RATIO_64 + symbols[offset:]
            ngrams.append(hashes[in_word])
            in_word = in_word[:-1] & is_letter[offset:-1]
        yield np.concatenate(ngrams).view(np.int64)


def document_profile(text: str, size: int) -> np.ndarray:
    """Return the ``size`` most frequent n-grams of a non-empty text; ties go to smaller hashes."""
    running_counts = []
    for ngrams in letter_grams(text):
        running_counts = [merge_value_counts([*running_counts, count_values(ngrams)])]
    ngrams, counts = running_counts[0]
    return ngrams[np.argsort(-counts, kind="stable")[:size]]


@dataclass(frozen=True)
class LanguageProfiles:
    """All language profiles, stored as an inverted index from n-gram to (language, rank)."""

    languages: tuple[str, ...]
    size: int
    document_size: int
    grams: np.ndarray
    first_entry: np.ndarray
    entry_language: np.ndarray
    entry_rank: np.ndarray

    def distances(self, profile: np.ndarray) -> np.ndarray:
        """Return the out-of-place distance to each language; a missing n-gram costs ``size``."""
        ngram_indices = lookup_indices(self.grams, profile)
        starts = self.first_entry[ngram_indices]
        n_entries = self.first_entry.take(ngram_indices + 1, mode="clip") - starts
        rank = np.repeat(np.arange(len(profile)), n_entries)
        entries = (
            np.arange(len(rank)) + (starts - (np.cumsum(n_entries) - n_entries))[rank]
        )
        scores = self.size - np.abs(self.entry_rank[entries] - rank)
        max_distance = self.size * len(profile)
        return max_distance - np.bincount(
            self.entry_language[entries], scores, len(self.languages)
        )

    def identify(self, text: str) -> tuple[str, float]:
        """Return the nearest language and its score, 1 - distance / maximum possible distance."""
        if not self.languages or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        profile = document_profile(text, self.document_size)
        distances = self.distances(profile)
        nearest = distances.argmin()
        return self.languages[nearest], 1 - distances[nearest] / (
            self.size * len(profile)
        )


def fit_profiles(
    docs: DataFrame, size: int = 1000, document_size: int = 400
) -> LanguageProfiles:
    """Fit a profile of ``size`` n-grams per ``lang`` from the full text of all labelled documents.

    Null languages and texts without letters are ignored, and duplicate rows are each counted.
    Raises ``ValueError`` if the result exceeds ``MAX_LANGUAGES`` full profiles, since a column
    with such high cardinality cannot be a language label.
    """
    if document_size > size:
        raise ValueError("a document's profile cannot be longer than a language's")
    counts = count_keys(docs, col("lang"), letter_grams)
    # Take the top n-grams per shard first to bound the rows in each language's final window.
    for partition_cols in (["label", pmod("key", lit(_N_SHARDS))], ["label"]):
        rank = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(desc("n"), "key")
        )
        counts = counts.withColumn("rank", rank).filter(col("rank") <= size)
    entries = counts.limit(MAX_LANGUAGES * size + 1).toArrow().sort_by("key")
    if len(entries) > MAX_LANGUAGES * size:
        raise ValueError(f"column lang holds more than {MAX_LANGUAGES} languages")
    languages, language_indices = np.unique(
        entries["label"].to_numpy(), return_inverse=True
    )
    ngrams, starts = np.unique(entries["key"].to_numpy(), return_index=True)
    return LanguageProfiles(
        languages=tuple(languages),
        size=size,
        document_size=document_size,
        grams=ngrams,
        first_entry=np.append(starts, len(entries)),
        entry_language=language_indices,
        entry_rank=entries["rank"].to_numpy() - 1,
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` in [0, 1], based only on each document's full text.

    Null texts and texts without letters get 'und' and 0, as do all texts if ``profiles`` is
    empty. Ties go to the first language in code point order.
    """
    return with_computed_columns(
        docs, sanitised_text(), profiles.identify, "lang_pred string, score double"
    )


def fit_min_score(
    docs: DataFrame, profiles: LanguageProfiles, fraction: float = 0.45
) -> Column:
    """Return a threshold per ``lang_pred``: ``fraction`` of the mean score for that ``lang``.

    Gibberish and other languages score about a third of the mean from shared letters alone, while
    even short texts in the language score over half. Rows of ``docs`` without letters or a
    language label are excluded.
    """
    scored = identify_languages(
        docs.select("lang", "text").filter(isnotnull("lang")), profiles
    )
    by_language = scored.filter(col("lang_pred") != UNDETERMINED).groupBy("lang")
    # Cast to decimal so the mean does not depend on summation order.
    means = by_language.agg(
        avg(col("score").cast("decimal(18, 12)")).cast("double")
    ).collect()
    entries = [(lit(lang).cast("string"), lit(fraction * mean)) for lang, mean in means]
    return create_map(*chain(*entries))[col("lang_pred")] if entries else lit(0.0)


def is_identified(min_score: Column | float = 0.05) -> Column:
    """Return a predicate for texts that match a fitted language with at least ``min_score``.

    The default only rejects unknown scripts, which score 0. To also reject other texts in a known
    script, pass the result of ``fit_min_score``.
    """
    return (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
