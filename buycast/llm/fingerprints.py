"""Document fingerprints by one-permutation MinHash, with DataFrame functions only.

Each shingle is hashed once; the leading bits name a bin, and each bin keeps its least hash (Li,
Owen and Zhang, 2012). An empty bin borrows from the first filled bin along a random order of its
own, which is optimal densification (Shrivastava, 2017). Only a few bits per bin are stored, and
``likeness`` takes out the agreement that they show by chance (Li and König, 2010).
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_min,
    bit_count,
    coalesce,
    col,
    concat,
    conv,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from buycast.llm.expressions import WORD_PATTERN, let

_HASH_BITS = 62
_WORD_BITS = 32
_WORD_DIGITS = _WORD_BITS // 4
_DIRECT_PROBES = 12


def _index_range(count: int) -> Column:
    return sequence(lit(0), lit(count - 1))


@dataclass(frozen=True)
class Fingerprinter:
    """Fingerprints of ``bins`` times ``bits`` bits over lower-cased ``width``-word shingles."""

    width: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self):
        if (
            self.width < 1
            or self.bins.bit_count() != 1
            or self.bits not in (1, 2, 4, 8, 16)
        ):
            raise ValueError(
                "width must be positive, bins a power of 2, and bits 1, 2, 4, 8 or 16"
            )
        if self.bins * self.bits < _WORD_BITS:
            raise ValueError(f"a fingerprint needs at least {_WORD_BITS} bits")

    def fingerprint(self, text: Column) -> Column:
        """The fingerprint of a whole text, as hexadecimal digits.

        A text shorter than a shingle is one shingle. So null, empty and blank texts share one
        fingerprint, which resembles no other.
        """
        words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(WORD_PATTERN), 0)
        shingles = let(transform(words, lambda word: xxhash64(word)), self._shingles)
        return let(let(self._bin_minima(shingles), self._densified), self._packed)

    def likeness(self, first: Column, second: Column) -> Column:
        """The Jaccard similarity that two fingerprints suggest, from 0 to 1; null if one is."""
        lowest_bits = sum(1 << shift for shift in range(0, _WORD_BITS, self.bits))

        def words(digits: Column) -> Column:
            def word(index: Column) -> Column:
                part = substring(digits, index * _WORD_DIGITS + 1, _WORD_DIGITS)
                return conv(part, 16, 10).cast("long")

            return transform(_index_range(self._n_words), word)

        def unequal_bins(difference: Column) -> Column:
            shifted = (shiftright(difference, shift) for shift in range(self.bits))
            return bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(lowest_bits)
            )

        pairs = let(first, words), let(second, words)
        differences = zip_with(*pairs, lambda one, other: one.bitwiseXOR(other))
        unequal = aggregate(
            differences, lit(0), lambda total, own: total + unequal_bins(own)
        )
        estimate = 1 - unequal / (self.bins * (1 - 2.0**-self.bits))
        return let(estimate, lambda value: when(value < 0, 0.0).otherwise(value))

    @property
    def _n_words(self) -> int:
        return self.bins * self.bits // _WORD_BITS

    @property
    def _value_bits(self) -> int:
        return _HASH_BITS - (self.bins.bit_length() - 1)

    def _shingles(self, words: Column) -> Column:
        starts = sequence(lit(0), greatest(size(words) - self.width, lit(0)))

        def shingle(start: Column) -> Column:
            hashed = xxhash64(*(get(words, start + step) for step in range(self.width)))
            return shiftleft(shiftrightunsigned(hashed, 65 - _HASH_BITS), 1)

        return transform(starts, shingle)

    def _bin_minima(self, shingles: Column) -> Column:
        """Each bin's least hash, or null. Hashes are even, and an odd marker ends every bin."""
        span = lit(1 << self._value_bits).cast("long")
        markers = sequence(span - 1, span * self.bins - 1, span)

        def firsts(ordered: Column) -> Column:
            def opens_bin(value: Column, index: Column) -> Column:
                return (index == 0) | (
                    value.bitwiseXOR(get(ordered, index - 1)) >= span
                )

            return F.filter(ordered, opens_bin)

        least = let(sort_array(concat(shingles, markers)), firsts)
        return transform(least, lambda value: when(value.bitwiseAND(1) == 0, value))

    def _densified(self, minima: Column) -> Column:
        """Fill each empty bin from the first filled one that it probes.

        An expression cannot loop until it succeeds. After a few direct probes, the rest of the
        bin's order is therefore the order of a hash, which is searched among the filled bins.
        """

        def first_by_hash(index: Column, filled: Column) -> Column:
            def turn(other: Column) -> Column:
                return xxhash64(other, index).bitwiseAND(-self.bins) + other

            return array_min(transform(filled, turn))

        def fill(index: Column, filled: Column) -> Column:
            probes = [
                xxhash64(index, lit(attempt)) for attempt in range(_DIRECT_PROBES)
            ]
            order = [index, *probes, first_by_hash(index, filled)]
            places = (probe.bitwiseAND(self.bins - 1).cast("int") for probe in order)
            return coalesce(*(get(minima, place) for place in places))

        values = array_compact(minima)
        filled_bins = transform(
            values, lambda value: shiftright(value, self._value_bits)
        )
        return let(
            filled_bins,
            lambda filled: transform(
                _index_range(self.bins), lambda index: fill(index, filled)
            ),
        )

    def _packed(self, values: Column) -> Column:
        """The low bits of each bin. Its number is mixed in, so borrowed values clash apart."""
        per_word = _WORD_BITS // self.bits

        def word(number: Column) -> Column:
            def append(packed: Column, step: Column) -> Column:
                index = number * per_word + step
                low_bits = xxhash64(get(values, index), index).bitwiseAND(
                    2**self.bits - 1
                )
                return shiftleft(packed, self.bits) + low_bits

            packed = aggregate(_index_range(per_word), lit(0).cast("long"), append)
            return lpad(F.hex(packed), _WORD_DIGITS, "0")

        return lower(array_join(transform(_index_range(self._n_words), word), ""))


def with_fingerprints(
    docs: DataFrame, method: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Add the ``fingerprint`` of each row's text, without a shuffle. Equal texts get equal ones."""
    return docs.withColumn("fingerprint", method.fingerprint(col("text")))
