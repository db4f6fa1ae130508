"""A character n-gram language model of word spellings in the corpus.

Each letter, and the end of the word, is predicted from up to five preceding symbols in the same
word, with Witten-Bell smoothing. A context is packed into one integer, ten bits per symbol.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

from buycast.llm.arrays import find_runs
from buycast.llm.texts import chunk_text, letter_codes
from buycast.llm.training import count_keys

WORD_BREAK = 0
WORD_START = 0

_ORDER = 6
_SYMBOL_BITS = 10
_LAST_SYMBOL = 2**_SYMBOL_BITS - 1
_MASKS = [2 ** (_SYMBOL_BITS * length) - 1 for length in range(1, _ORDER + 1)]
# Bit offsets of the five symbols in a packed prefix or suffix, from first to last.
_SHIFTS = np.arange(_ORDER - 1)[::-1, None] * _SYMBOL_BITS
_UNSEEN_SYMBOL_COST = math.log(_LAST_SYMBOL)


def symbol_of(letter: str) -> int:
    """Return a letter's symbol ID. IDs collide only for letters over 1,000 code points apart."""
    return ord(letter) % _LAST_SYMBOL + 1


def spelling_grams(text: str) -> Iterator[np.ndarray]:
    """Yield arrays of n-grams that pack each letter and word end in ``text`` with its context."""
    for chunk in chunk_text(text):
        codes = letter_codes(chunk)
        symbols = (codes % _LAST_SYMBOL + 1) * (codes != WORD_BREAK)
        ngrams = symbols.copy()
        in_word = np.ones(len(symbols), bool)
        for lag in range(1, _ORDER):
            in_word[lag:] &= symbols[:-lag] != WORD_BREAK
            ngrams[lag:] |= (symbols[:-lag] << (_SYMBOL_BITS * lag)) * in_word[lag:]
        yield ngrams[1:]


def word_affixes(
    codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each word's packed five-letter prefix and suffix, zero-padded for shorter words."""
    offsets = np.arange(_ORDER - 1)[:, None]
    letters = codes.take((starts + offsets, ends - 1 - offsets[::-1]), mode="clip")
    prefixes, suffixes = ((letters % _LAST_SYMBOL + 1).astype(np.int64) << _SHIFTS).sum(
        axis=1
    )
    padding_bits = np.maximum(_ORDER - 1 + starts - ends, 0) * _SYMBOL_BITS
    return (
        prefixes >> padding_bits << padding_bits,
        suffixes & _MASKS[-2] >> padding_bits,
    )


def word_end_ngrams(suffixes: np.ndarray) -> np.ndarray:
    """Return the end-of-word n-gram for each suffix."""
    return suffixes << _SYMBOL_BITS


def prefix_ngrams(prefixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's first five n-grams along axis 0, and a mask of those ending in a letter.

    Positions past the end of the word are 0.
    """
    ngrams = prefixes >> _SHIFTS
    is_letter = ngrams & _LAST_SYMBOL != WORD_BREAK
    ngrams[1:] *= is_letter[:-1]
    return ngrams, is_letter


def cross_boundary_ngrams(
    suffixes: np.ndarray, prefixes: np.ndarray, n: int = _ORDER - 1
) -> np.ndarray:
    """Return the n-grams for the first ``n`` letters of each prefix when appended to a suffix.

    Letter positions run along axis 0, and positions without a letter are 0.
    """
    ngrams = prefixes >> _SHIFTS[:n]
    context = word_end_ngrams(suffixes) << _SHIFTS[::-1][:n]
    return (context & _MASKS[-1] | ngrams) * (ngrams & _LAST_SYMBOL != WORD_BREAK)


class CharacterModel:
    """Computes the cost (negative log-probability, in nats) of a symbol given its context.

    Each order stores three arrays: its sorted n-grams between two sentinels, their costs, and
    the cost of backing off from each n-gram's context to the next shorter one.
    """

    def __init__(self, tallies: Sequence[tuple[np.ndarray, np.ndarray]]):
        """Build from ``tallies``, the sorted n-grams and counts of each order, lowest first."""
        self._orders = []
        for mask, (ngrams, counts) in zip(_MASKS, tallies, strict=True):
            starts, n_distinct = find_runs(ngrams >> _SYMBOL_BITS)
            totals = np.repeat(np.add.reduceat(counts, starts) + n_distinct, n_distinct)
            backoff_weights = np.repeat(n_distinct, n_distinct) / totals
            probabilities = counts / totals + backoff_weights * np.exp(
                -self.costs(ngrams)
            )
            vocab = np.concatenate(([-1], ngrams, [mask + 1]))
            cost_arrays = (
                np.pad(-np.log(p), 1) for p in (probabilities, backoff_weights)
            )
            self._orders.insert(0, (mask, vocab, *cost_arrays))

    def costs(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the cost of each n-gram's last symbol given the preceding symbols."""
        total_costs = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for mask, vocab, costs, backoff_costs in self._orders:
            ngrams = ngrams & mask
            indices = vocab.searchsorted(ngrams)
            context = ngrams >> _SYMBOL_BITS
            is_unseen = vocab[indices] != ngrams
            indices -= vocab[indices] >> _SYMBOL_BITS != context
            backoff_cost = backoff_costs[indices] * (
                vocab[indices] >> _SYMBOL_BITS == context
            )
            total_costs[pending] += np.where(is_unseen, backoff_cost, costs[indices])
            ngrams = ngrams[is_unseen]
            pending = pending[is_unseen]
            if not len(pending):
                break
        total_costs[pending] += _UNSEEN_SYMBOL_COST
        return total_costs

    def step(self, context: int, symbol: int) -> tuple[float, int]:
        """Return the cost of ``symbol`` and the next context. Breaks outside a word cost 0."""
        ngram = context << _SYMBOL_BITS | symbol
        if not ngram:
            return 0.0, WORD_START
        cost = 0.0
        next_context = WORD_START if symbol == WORD_BREAK else ngram & _MASKS[-2]
        for mask, ngrams, costs, backoff_costs in self._orders:
            ngram, vocab = ngram & mask, ngrams.data
            index = bisect_left(vocab, ngram)
            if vocab[index] == ngram:
                return cost + costs.item(index), next_context
            index -= vocab[index] >> _SYMBOL_BITS != ngram >> _SYMBOL_BITS
            if vocab[index] >> _SYMBOL_BITS == ngram >> _SYMBOL_BITS:
                cost += backoff_costs.item(index)
        return cost + _UNSEEN_SYMBOL_COST, next_context


def fit_character_model(docs_df: DataFrame) -> CharacterModel:
    """Fit the model by counting n-grams of every order in the full text of all documents.

    The model sent to executors uses 24 bytes per distinct n-gram of each order.
    """
    max_order_df = count_keys(docs_df, lit("all"), spelling_grams)
    masks = array(*(lit(mask).cast("long") for mask in _MASKS))
    counts_table = (
        max_order_df.withColumn("mask", explode(masks))
        .groupBy("mask", col("key").bitwiseAND(col("mask")).alias("gram"))
        .agg(F.sum("n"))
        .toArrow()
        .sort_by("gram")
    )
    mask, ngrams, counts = (column.to_numpy() for column in counts_table.columns)
    return CharacterModel([(ngrams[mask == m], counts[mask == m]) for m in _MASKS])
