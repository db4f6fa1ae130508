"""Deobfuscate leetspeak, spaced-out letters and repeated letters by noisy-channel decoding.

Each input character has a few candidate readings, each with a channel (obfuscation) cost. The
Viterbi algorithm finds the path that minimises channel cost plus character model cost. Words with
a single reading are skipped, as are words whose only ambiguity is a repeated letter that is
plausible under the model. A second pass merges adjacent fragments of any length that are much
more likely as one word than as separate words.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import islice

import numpy as np

from buycast.llm.arrays import GOLDEN_RATIO_64
from buycast.llm.character_model import (
    WORD_BREAK,
    WORD_START,
    CharacterModel,
    word_end_ngrams,
    cross_boundary_ngrams,
    prefix_ngrams,
    symbol_of,
    word_affixes,
)
from buycast.llm.texts import character_classes, code_points

# Digits and special characters, mapped to the letters they commonly replace.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
}
SEPARATORS = " .-_*/~"

# Channel cost of each obfuscation, in nats. A lookalike inside a word is rarely literal.
_SUBSTITUTED, _LITERAL_INSIDE = 1.5, 6.0
_SPACED, _SPLIT = 0.1, 4.0
_DOUBLED, _STRETCHED = 7.0, 0.2
# Unlike a gap between single letters, one between longer fragments is nearly always a word break.
_BROKEN_WORD_COST = 7.0
_COST_EPSILON = 1e-9

_LOOKALIKE_CHARS = re.escape("".join(LOOKALIKES))
_GLYPH = rf"(?:[^\W_]|[{_LOOKALIKE_CHARS}])"
_SPACED_OUT = re.compile(
    rf"{_GLYPH}(?:[{re.escape(SEPARATORS)}]{{1,3}}{_GLYPH}(?![^\W_])){{2,}}+"
)
_GAP = re.compile(rf"[{re.escape(SEPARATORS)}]{{1,3}}")
_NUMBERS = re.compile(rf"(?:\+?\$?\d++[$+]?[{re.escape(SEPARATORS)}]*+)++!?")
_CHARACTER_CLASSES = r"\p{L}", rf"[\p{{N}}{_LOOKALIKE_CHARS}]"
_LETTER, _SIGN = 1, 2
# No span contains this character, so it is always preserved and decoding never crosses it.
_TEXT_DELIMITER = "\0"

_CACHE_SIZE = 2**17
_MAX_CACHED_LENGTH = 40
_SLOT_BITS = 19
_GAPS_PER_BATCH = 2**13

type Reading = tuple[str, int | None, float]


def readings(span: str, place: int) -> list[Reading]:
    """Return the candidate readings of ``span[place]`` as (text, symbol or None, cost) tuples."""
    char = span[place]
    if char in SEPARATORS:
        return [(char, WORD_BREAK, _SPLIT), ("", None, _SPACED)]
    if char.isalpha():
        candidates = [(char, symbol_of(char), 0.0)]
    else:
        is_inside_word = span[place + 1 : place + 2].isalpha()
        candidates = [(char, WORD_BREAK, _LITERAL_INSIDE * is_inside_word)]
        candidates += [
            (letter, symbol_of(letter), _SUBSTITUTED)
            for letter in LOOKALIKES.get(char, "")
        ]
    if place and span[place - 1] == char:
        is_long_run = char * 3 in span[max(place - 2, 0) : place + 2]
        candidates.append(("", None, _STRETCHED if is_long_run else _DOUBLED))
    return candidates


def _letter_readings(span: str, place: int) -> list[Reading]:
    """Return the readings that do not introduce a word break."""
    return [reading for reading in readings(span, place) if reading[1] != WORD_BREAK]


def _fragment_readings(span: str, place: int) -> list[Reading]:
    """Return readings that leave letters unchanged and either keep or drop each separator."""
    char = span[place]
    if char not in SEPARATORS:
        return [(char, symbol_of(char), 0.0)]
    deletion_cost = _SPACED if span[place - 1] in SEPARATORS else _BROKEN_WORD_COST
    return [(char, WORD_BREAK, 0.0), ("", None, deletion_cost)]


def find_ambiguous_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield offsets of spaced-out letters and words with a digit, lookalike or repeated letter."""
    codes = code_points(f" {text} ")
    classes = character_classes(*_CHARACTER_CLASSES).take(codes)
    boundaries = np.flatnonzero((classes[1:] == 0) != (classes[:-1] == 0))
    starts, ends = boundaries[::2], boundaries[1::2]
    is_ambiguous = (classes[1:] == _SIGN) | (classes[1:] == _LETTER) & (
        codes[1:] == codes[:-1]
    )
    is_single = np.append(ends - starts == 1, False)
    is_candidate = is_single[:-1] & is_single[1:]
    is_candidate[np.searchsorted(ends, np.flatnonzero(is_ambiguous))] = True

    cursor = 0
    for start, end in zip(
        starts[is_candidate].tolist(), ends[is_candidate].tolist(), strict=True
    ):
        if start >= cursor:
            spaced_match = end == start + 1 and _SPACED_OUT.match(text, start)
            cursor = spaced_match.end() if spaced_match else end
            yield start, cursor


class _DirectMappedCache:
    """A direct-mapped cache for a vectorised function. Key 0 always returns 0."""

    def __init__(self, compute: Callable[[np.ndarray], np.ndarray], result_type: str):
        self._compute = compute
        self._slots = np.zeros(
            2**_SLOT_BITS, [("key", np.int64), ("result", result_type)]
        )

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        slots = (keys.view(np.uint64) * GOLDEN_RATIO_64 >> 64 - _SLOT_BITS).view(
            np.int64
        )
        entries = self._slots.take(slots.ravel())
        (misses,) = (entries["key"] != keys.ravel()).nonzero()
        if len(misses):
            entries["key"][misses] = missing_keys = keys.take(misses)
            unique_keys, inverse = np.unique(missing_keys, return_inverse=True)
            entries["result"][misses] = self._compute(unique_keys)[inverse]
            self._slots[slots.take(misses)] = entries[misses]
            self._slots[0] = 0
        return entries.reshape(keys.shape)["result"]


class Deobfuscator:
    """Restores obfuscated text using a character language model."""

    def __init__(self, model: CharacterModel):
        self.model = model
        self._step = lru_cache(_CACHE_SIZE)(model.step)
        self._restore_short = lru_cache(_CACHE_SIZE)(self._restore_span)
        self._costs = _DirectMappedCache(model.costs, "f8")
        self._opening_costs = _DirectMappedCache(self._spell_openings, "2f8")

    def __reduce__(self):
        return Deobfuscator, (self.model,)

    def restore(self, text: str) -> str:
        """Lowercase ``text`` and replace each ambiguous span with its most likely decoding."""
        text, parts, cursor = text.lower(), [], 0
        for start, end in find_ambiguous_spans(text):
            is_short = end - start <= _MAX_CACHED_LENGTH
            restore_span = self._restore_short if is_short else self._restore_span
            if (decoded := restore_span(span := text[start:end])) != span:
                parts += text[cursor:start], decoded
                cursor = end
        return self._rejoin("".join([*parts, text[cursor:]]))

    def restore_all(self, texts: Sequence[str]) -> list[str]:
        """Apply ``restore`` to all texts in one batch, which is much faster for short texts."""
        parts = iter(self.restore(_TEXT_DELIMITER.join(texts)).split(_TEXT_DELIMITER))
        return [
            _TEXT_DELIMITER.join(islice(parts, text.count(_TEXT_DELIMITER) + 1))
            for text in texts
        ]

    def decode(
        self, span: str, get_readings: Callable[[str, int], list[Reading]] = readings
    ) -> str:
        """Return the minimum-cost decoding of ``span`` using the Viterbi algorithm."""
        step, states = self._step, {WORD_START: (0.0, None)}
        for position in range(len(span)):
            next_states = {}
            for text, symbol, channel_cost in get_readings(span, position):
                for history, (cost, path) in states.items():
                    model_cost, next_history = (
                        (0.0, history) if symbol is None else step(history, symbol)
                    )
                    total = cost + channel_cost + model_cost
                    if (
                        next_history not in next_states
                        or total < next_states[next_history][0]
                    ):
                        next_states[next_history] = total, (text, path)
            states = next_states
        _, path = states[
            min(states, key=lambda state: states[state][0] + step(state, WORD_BREAK)[0])
        ]
        reversed_chars = []
        while path:
            text, path = path
            reversed_chars.append(text)
        return "".join(reversed(reversed_chars))

    def _restore_span(self, span: str) -> str:
        """Restore one span, preserving repeated trailing exclamation marks."""
        word = span.rstrip("!") if span.endswith("!!") else span
        if not any(map(str.isalpha, word)):
            return self._restore_signs(word) + span[len(word) :]
        if word.isalpha() and self._is_plausible(word):
            return span
        return self.decode(word) + span[len(word) :]

    def _restore_signs(self, span: str) -> str:
        """Decode a span without letters if it spells a plausible word.

        Numbers and runs of a single character are left unchanged.
        """
        if not _NUMBERS.fullmatch(span):
            for word in (span.removesuffix("!"), span):
                chars = set(word).difference(SEPARATORS)
                if len(chars) > 1 and chars <= LOOKALIKES.keys():
                    if self._is_plausible(
                        decoded := self.decode(word, _letter_readings)
                    ):
                        return decoded + span[len(word) :]
        return span

    def _rejoin(self, text: str) -> str:
        parts, cursor = [], 0
        for start, end in self._broken_spans(text):
            parts += text[cursor:start], self.decode(
                text[start:end], _fragment_readings
            )
            cursor = end
        return "".join([*parts, text[cursor:]])

    def _broken_spans(self, text: str) -> list[list[int]]:
        """Return the offsets of spans where merging fragments may lower the total cost."""
        codes = code_points(f" {text} ")
        is_letter = character_classes(*_CHARACTER_CLASSES).take(codes) == _LETTER
        boundaries = np.flatnonzero(is_letter[1:] != is_letter[:-1])
        word_bounds = boundaries.reshape(-1, 2) + 1
        spans = []
        for offset in range(0, len(word_bounds) - 1, _GAPS_PER_BATCH):
            candidate_gaps = self._suspect_gaps(
                codes, word_bounds[offset : offset + _GAPS_PER_BATCH + 1]
            )
            for index in 2 * (offset + candidate_gaps):
                start = boundaries[index]
                end = self._reach(text, boundaries[index:].reshape(-1, 2))
                if spans and start < spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], end)
                elif end > boundaries[index + 1]:
                    spans.append([start, end])
        return spans

    def _suspect_gaps(self, codes: np.ndarray, word_bounds: np.ndarray) -> np.ndarray:
        """Return indices of gaps where an adjacent fragment is less likely than the merged word.

        Costs are non-negative, so a merge is pruned if its first letter already costs too much.
        """
        prefixes, suffixes = word_affixes(codes, *word_bounds.T)
        total_costs, letter_costs = self._opening_costs(prefixes).T
        suffixes = suffixes[:-1]
        prefixes = prefixes[1:]
        left_cost = letter_costs[:-1]
        right_cost = total_costs[1:]
        first_ngrams = cross_boundary_ngrams(suffixes, prefixes, 1)[0]
        end_cost, lower_bound = self._costs(
            np.array((word_end_ngrams(suffixes), first_ngrams))
        )
        split_cost = end_cost + right_cost
        max_fragment_cost = np.maximum(end_cost, right_cost - left_cost)
        (gaps,) = (
            lower_bound
            < np.minimum(split_cost - _BROKEN_WORD_COST, max_fragment_cost)
            + _COST_EPSILON
        ).nonzero()
        if not len(gaps):
            return gaps
        merged_cost = self._costs(
            cross_boundary_ngrams(suffixes[gaps], prefixes[gaps])
        ).sum(axis=0)
        return gaps[
            (split_cost[gaps] - merged_cost > _BROKEN_WORD_COST)
            & (merged_cost < max_fragment_cost[gaps])
        ]

    def _reach(self, text: str, fragments: np.ndarray) -> int:
        """Return the end offset of the longest prefix of ``fragments`` that costs less merged.

        The merged word must also be more likely than its rarest fragment. Otherwise ordinary words
        in a low-resource language, which each have a high start cost, would be merged.
        """
        history = WORD_START
        merged_cost = 0.0
        split_cost = _BROKEN_WORD_COST
        max_fragment_cost = 0.0
        merge_end, prev_end = fragments[0, 1], None
        for start, end in fragments:
            if prev_end and (
                merged_cost >= split_cost or not _GAP.fullmatch(text, prev_end, start)
            ):
                break
            symbols = list(map(symbol_of, text[start:end]))
            append_cost, history = self._spell(history, symbols)
            fragment_cost, _ = self._spell(WORD_START, [*symbols, WORD_BREAK])
            merged_cost = merged_cost + append_cost
            split_cost = split_cost + fragment_cost - _BROKEN_WORD_COST
            max_fragment_cost = max(max_fragment_cost, fragment_cost)
            if merged_cost + self._step(history, WORD_BREAK)[0] < min(
                split_cost, max_fragment_cost
            ):
                merge_end = end
            prev_end = end
        return merge_end

    def _spell(self, history: int, symbols: list[int]) -> tuple[float, int]:
        total = 0.0
        for symbol in symbols:
            cost, history = self._step(history, symbol)
            total += cost
        return total, history

    def _spell_openings(self, prefixes: np.ndarray) -> np.ndarray:
        """Return each prefix's cost with and without the word break that ends a short word."""
        ngrams, is_letter = prefix_ngrams(prefixes)
        costs = self._costs(ngrams)
        return np.array((costs.sum(axis=0), (costs * is_letter).sum(axis=0))).T

    def _is_plausible(self, word: str) -> bool:
        history = WORD_START
        for symbol in (*map(symbol_of, word), WORD_BREAK):
            cost, history = self._step(history, symbol)
            if cost > _DOUBLED:
                return False
        return True
