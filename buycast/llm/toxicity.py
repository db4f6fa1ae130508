"""Toxicity scoring on deobfuscated text.

Texts are first restored by ``deobfuscation``. A single insult can make a long text toxic, so the
restored text is scored with a decision list (Yarowsky, 1994), where the strongest matching cue
determines the score. A cue is a word or word prefix, and all cues are learnt from document labels.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    monotonically_increasing_id,
    row_number,
    sha2,
)

from buycast.llm.arrays import GOLDEN_RATIO_64, lookup_indices, count_values
from buycast.llm.character_model import fit_character_model
from buycast.llm.deobfuscation import Deobfuscator
from buycast.llm.texts import (
    chunk_text,
    letter_codes,
    sanitised_text,
    with_computed_columns,
)
from buycast.llm.training import count_keys
from buycast.session import checkpoint_df

_SHORTEST_CUE, _LONGEST_CUE = 3, 12
_MIN_SUPPORT = 2
# In a heavily duplicated toxic text, every rare word looks like a cue. Other texts match few cues.
_FEW_CUES, _LEAST_WITNESSES = 64, 5
_SIEVE_MASK = 2**18 - 1
_CANDIDATE_SIEVE_MASK = 2**22 - 1
# Smoothing pseudo-count: each cue starts with this many documents at the base toxicity rate.
_PRIOR_DOCUMENTS = 2.0


def extract_cues(restored: str) -> Iterator[np.ndarray]:
    """Yield word prefix hashes for each chunk; the end-of-word marker counts as a letter."""
    for chunk in chunk_text(restored):
        codes, hashes_by_length = letter_codes(chunk), []
        offsets = np.flatnonzero(codes[:-1] == 0)
        hashes = np.zeros(len(offsets), np.uint64)
        for length in range(1, _LONGEST_CUE + 1):
            letters = codes[length:].take(offsets)
            hashes = hashes * GOLDEN_RATIO_64 + letters
            hashes_by_length.append(hashes)
            (active_indices,) = letters.nonzero()
            offsets = offsets.take(active_indices)
            hashes = hashes.take(active_indices)
        yield np.concatenate(hashes_by_length[_SHORTEST_CUE - 1 :]).view(np.int64)


def _distinct_cues(restored: str) -> Iterator[np.ndarray]:
    distinct = np.empty(0, np.int64)
    for hashes in extract_cues(restored):
        distinct, _ = count_values(np.concatenate((distinct, hashes)))
    yield distinct


@dataclass(frozen=True)
class DecisionList:
    """Cue hashes in ascending order with their ranks; the last rank is the no-match default.

    ``sieve`` is a bitmap prefilter on the low hash bits that rejects most hashes without a search.
    """

    hashes: np.ndarray
    ranks: np.ndarray
    sieve: np.ndarray
    chance_by_rank: np.ndarray | None = None

    @classmethod
    def of(cls, ranked_hashes: np.ndarray) -> "DecisionList":
        """Build a decision list from cue hashes ordered from strongest to weakest."""
        ranks = np.argsort(ranked_hashes)
        sieve = np.zeros(_SIEVE_MASK + 1, bool)
        sieve[ranked_hashes & _SIEVE_MASK] = True
        return cls(ranked_hashes[ranks], np.append(ranks, len(ranks)), sieve)

    def ranks_in(self, restored: str) -> np.ndarray:
        """Return the ranks of matching cues, strongest first, followed by the default rank."""
        matched_ranks = [self.ranks[-1:]]
        for hashes in extract_cues(restored):
            candidates = hashes[self.sieve.take(hashes & _SIEVE_MASK)]
            matched_ranks.append(self.ranks[lookup_indices(self.hashes, candidates)])
        return count_values(np.concatenate(matched_ranks))[0]


@dataclass(frozen=True)
class ToxicityModel:
    """A text deobfuscator and the decision list that scores its output."""

    restorer: Deobfuscator
    rules: DecisionList | None = None

    def restore_all(self, texts: list[str]) -> list[tuple[str]]:
        """Deobfuscate a batch of texts, returning one row tuple per text."""
        return list(zip(self.restorer.restore_all(texts)))

    def score(self, text: str) -> tuple[float]:
        """Return the probability that ``text`` is toxic."""
        return self.score_all([text])[0]

    def score_all(self, texts: list[str]) -> list[tuple[float]]:
        """Return the probability that each text is toxic."""
        return [
            (
                (
                    self.rules.chance_by_rank[self.rules.ranks_in(restored)[0]]
                    if text.strip()
                    else 0.0
                ),
            )
            for text, restored in zip(
                texts, self.restorer.restore_all(texts), strict=True
            )
        ]


def _restore_and_deduplicate(examples: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``example`` ids and deduplicate on restored ``text`` and ``label``; no text is shuffled."""
    restored = with_computed_columns(
        examples, col("text"), model.restore_all, "text string", in_lists=True
    )
    indexed = checkpoint_df(
        restored.withColumn("example", monotonically_increasing_id())
    )
    first_ids = indexed.groupBy(sha2("text", 256), "label").agg(
        F.min("example").alias("example")
    )
    return indexed.join(
        broadcast(checkpoint_df(first_ids.select("example"))), "example", "semi"
    )


def _candidate_cues(restored: DataFrame, base_rate: float) -> DataFrame:
    """Return ``key`` and smoothed toxicity rate ``chance`` for cues found mostly in toxic texts."""
    counts = count_keys(restored, col("label"), _distinct_cues)
    n_toxic = F.sum(col("n") * col("label").cast("int"))
    smoothed_rate = (n_toxic + _PRIOR_DOCUMENTS * base_rate) / (
        F.sum("n") + _PRIOR_DOCUMENTS
    )
    return checkpoint_df(
        counts.groupBy("key")
        .agg(n_toxic.alias("toxic"), smoothed_rate.alias("chance"))
        .filter((col("toxic") >= _MIN_SUPPORT) & (col("chance") > max(base_rate, 0.5)))
        .select("key", "chance")
    )


def _prefilter_cues(sieve: np.ndarray, restored: str) -> tuple[np.ndarray]:
    candidates = [
        hashes[sieve.take(hashes & _CANDIDATE_SIEVE_MASK)]
        for hashes in extract_cues(restored)
    ]
    return (count_values(np.concatenate([np.empty(0, np.int64), *candidates]))[0],)


def _match_candidate_cues(restored: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return one row per example and matching candidate, prefiltering cues to reduce join input."""
    low_bits = candidates.select(
        col("key").bitwiseAND(_CANDIDATE_SIEVE_MASK)
    ).distinct()
    sieve = np.zeros(_CANDIDATE_SIEVE_MASK + 1, bool)
    sieve[low_bits.toArrow()[0].to_numpy()] = True
    prefiltered = with_computed_columns(
        restored, col("text"), partial(_prefilter_cues, sieve), "key array<long>"
    )
    example_cues = prefiltered.select("example", "label", explode("key").alias("key"))
    return checkpoint_df(example_cues.join(candidates, "key"))


def _evaluate_cues(matches: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``harmless`` examples in which each cue is the top-ranked match.

    ``witnesses`` counts toxic examples that contain the cue and have under ``_FEW_CUES`` matches.
    """
    example_window = Window.partitionBy("example")
    flags = {
        "decides": row_number().over(example_window.orderBy(desc("chance"), "key"))
        == 1,
        "among_few": count("key").over(example_window) < _FEW_CUES,
    }
    is_toxic = col("label") == 1
    by_cue = matches.withColumns(flags).groupBy("key", "chance")
    return by_cue.agg(
        count_if(col("decides") & is_toxic).alias("toxic"),
        count_if(col("decides") & ~is_toxic).alias("harmless"),
        count_if(col("among_few") & is_toxic).alias("witnesses"),
    )


def fit_toxicity(docs: DataFrame, examples: DataFrame) -> ToxicityModel:
    """Fit a character model on all ``docs`` and a decision list on ``labelled_texts`` output.

    Each candidate cue is evaluated on the examples. It is retained if enough toxic examples have
    it as their top match or as one of only a few matches; the rest are pruned as noise or
    near-duplicate artefacts. A cue's score is the lower of two toxicity rates: among examples that
    contain it, and among those where it ranks first. Examples are deduplicated on label and
    restored text.
    """
    model = ToxicityModel(Deobfuscator(fit_character_model(docs)))
    restored = _restore_and_deduplicate(examples, model)
    n_toxic, n_examples = restored.agg(
        count_if(col("label") == 1), count("label")
    ).first()
    base_rate = n_toxic / max(n_examples, 1)

    matches = _match_candidate_cues(restored, _candidate_cues(restored, base_rate))
    has_support = (col("toxic") >= _MIN_SUPPORT) | (
        col("witnesses") >= _LEAST_WITNESSES
    )
    selected = _evaluate_cues(matches).filter(
        has_support & (col("toxic") >= col("harmless"))
    )
    stats = _evaluate_cues(
        matches.join(broadcast(selected.select("key")), "key", "semi")
    ).toArrow()
    stats = stats.sort_by([("chance", "descending"), ("key", "ascending")])

    hashes, cue_rates, toxic, harmless, _ = (
        column.to_numpy() for column in stats.columns
    )
    top_match_counts = np.append(
        toxic + harmless, n_examples - toxic.sum() - harmless.sum()
    )
    cue_rates = np.append(cue_rates, base_rate)
    toxic = np.append(toxic, n_toxic - toxic.sum())
    probabilities = np.minimum(cue_rates, (toxic + cue_rates) / (top_match_counts + 1))
    return replace(
        model, rules=replace(DecisionList.of(hashes), chance_by_rank=probabilities)
    )


def restore_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``restored``, the deobfuscated text used by ``score_toxicity`` (empty for null text)."""
    return with_computed_columns(
        docs, sanitised_text(), model.restore_all, "restored string", in_lists=True
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add the toxicity probability ``score`` and ``predicted`` (1 if ``score >= threshold``).

    Null and blank texts score 0, as do all texts if the model was trained without toxic examples.
    Identical texts receive the same score.
    """
    scored = with_computed_columns(
        docs, sanitised_text(), model.score_all, "score double", in_lists=True
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
