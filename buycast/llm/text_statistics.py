"""Language-agnostic document statistics, transformed to be approximately normally distributed."""

from collections import Counter

import numpy as np

from buycast.llm.arrays import GOLDEN_RATIO_64, count_values
from buycast.llm.shingles import word_hashes
from buycast.llm.texts import character_classes, code_points, chunk_text

STATISTICS = (
    "words",
    "word_length",
    "line_length",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "short_words",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_pairs",
    "repeated_lines",
)

# Characters that match none of these classes are counted as symbols.
_CHARACTER_CLASSES = (
    r"\s",
    r"\p{N}",
    r"[.,;:?'\"()\-‘’“”«»。、，]",
    r"\p{Lu}",
    r"[\p{L}\p{M}]",
)
_FIRST_LETTER_CLASS = 4
_SHORT_WORD_LENGTH = 3


def _character_counts(text: str) -> np.ndarray:
    """Return the character count per class, followed by the number of short runs of letters."""
    counts = np.zeros(len(_CHARACTER_CLASSES) + 2, np.int64)
    for chunk in chunk_text(text):
        classes = character_classes(*_CHARACTER_CLASSES).take(code_points(chunk))
        counts[:-1] += np.bincount(classes, minlength=len(_CHARACTER_CLASSES) + 1)
        is_letter = np.concatenate(([False], classes >= _FIRST_LETTER_CLASS, [False]))
        boundaries = np.flatnonzero(is_letter[1:] != is_letter[:-1])
        counts[-1] += np.count_nonzero(
            boundaries[1::2] - boundaries[::2] <= _SHORT_WORD_LENGTH
        )
    return counts


def text_statistics(text: str) -> np.ndarray | None:
    """Compute the ``STATISTICS`` features for the full text, or return None if it has no words.

    Sizes are log-transformed. Ratios use the arcsine square root transform, which stabilises
    their variance and maps a ratio of 0 to the same value regardless of text length.
    """
    words = word_hashes(text)
    n_words = len(words)
    if not n_words:
        return None
    symbols, whitespace, digits, punctuation, upper, lower, short = _character_counts(
        text
    ).tolist()
    non_whitespace = max(len(text) - whitespace, 1)
    _, word_counts = count_values(words)
    _, bigram_counts = count_values(words[:-1] * GOLDEN_RATIO_64 + words[1:])
    line_counts = Counter(filter(None, text.split("\n")))
    sizes = [n_words, non_whitespace / n_words, n_words / line_counts.total()]
    ratios = [
        upper / max(upper + lower, 1),
        digits / non_whitespace,
        punctuation / non_whitespace,
        symbols / non_whitespace,
        min(short / n_words, 1),
        len(word_counts) / n_words,
        (word_counts.max() - 1) / n_words,
        np.count_nonzero(words[1:] == words[:-1]) / n_words,
        (n_words - 1 - len(bigram_counts)) / n_words,
        sum(len(line) * (n - 1) for line, n in line_counts.items()) / len(text),
    ]
    return np.concatenate((np.log(sizes), np.arcsin(np.sqrt(ratios))))
