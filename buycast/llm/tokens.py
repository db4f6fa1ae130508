"""Byte-level byte-pair encoding (BPE) and decoding of documents, without a shuffle."""

import base64
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import islice

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, transform

from buycast.llm import utf8
from buycast.llm.splitting import iter_matches
from buycast.llm.texts import CHUNK_CHARS, sanitised_text, with_computed_columns
from buycast.llm.transducer import MergeTransducer, pack_token_ids

# Pre-tokenization pattern for 50,000-token byte-level vocabularies; matches are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MATCH_CACHE_SIZE = 170_000
_MAX_CACHED_LENGTH = 32
_STEP_CACHE_SIZE = 2**12


class _EncodingCache(dict):
    """Cache of packed token ids by regex match, to avoid re-encoding frequent words."""

    def __init__(self, ranks: Mapping[bytes, int]):
        super().__init__()
        self._ranks = ranks
        self._transducer = MergeTransducer(ranks)

    def __missing__(self, match: str) -> bytes:
        data = match.encode()
        # A match found in the vocabulary maps directly to its id, even if no merge produces it.
        ids = (
            pack_token_ids((self._ranks[data],))
            if data in self._ranks
            else self._transducer.encode(data)
        )
        if len(self) >= _MATCH_CACHE_SIZE:
            # Evict the newer half, since the earliest matches tend to be the most frequent.
            oldest_entries = list(islice(self.items(), _MATCH_CACHE_SIZE // 2))
            self.clear()
            self.update(oldest_entries)
        if len(data) <= _MAX_CACHED_LENGTH:
            self[match] = ids
        return ids


@dataclass(frozen=True)
class Tokenizer:
    """Byte-level BPE tokenizer in which a token's rank is both its id and its merge priority."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )

    def __reduce__(self):
        return Tokenizer, (self.ranks, self.pattern)

    @classmethod
    def load(cls, filename: str, directory: str | None = None) -> "Tokenizer":
        """Load base64 tokens and ranks from a file; ``directory`` defaults to ``$TOKENIZER_DIR``."""
        with open(
            os.path.join(directory or os.environ["TOKENIZER_DIR"], filename), "rb"
        ) as file:
            entries = filter(None, map(bytes.split, file))
            return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, text: str) -> np.ndarray:
        """Encode the full text as token ids, treating special token strings as ordinary text."""
        encoded = map(self._encoded.__getitem__, iter_matches(self._splitter, text))
        if len(text) <= CHUNK_CHARS:
            ids = b"".join(encoded)
        else:
            ids = bytearray()
            for match_ids in encoded:
                ids += match_ids
        return np.frombuffer(ids, np.int32)

    def decode_stream(self, ids: Iterable[int]) -> Iterator[str]:
        """Decode incrementally, yielding the text completed by each token id.

        Unknown ids and invalid UTF-8 sequences decode to replacement characters.
        """
        state = None
        for token_id in ids:
            text, state = self._step(state, token_id)
            yield text
        if state:
            yield utf8.REPLACEMENT_CHAR

    def decode(self, ids: Sequence[int]) -> str:
        """Decode ``ids`` by table lookup, using incremental decoding only for partial characters."""
        text_by_id, is_complete = self._from_rest
        ids = np.asarray(ids, np.int64)
        ids = np.where((ids >= 0) & (ids < len(text_by_id)), ids, -1)
        texts, position = text_by_id.take(ids).tolist(), 0
        for start in np.flatnonzero(~is_complete.take(ids)).tolist():
            state, position = None, max(start, position)
            while position == start or state and position < len(texts):
                texts[position], state = self._step(state, ids.item(position))
                position += 1
            if state:
                texts[-1] += utf8.REPLACEMENT_CHAR
        return "".join(texts)

    @cached_property
    def _splitter(self) -> regex.Pattern:
        return regex.compile(self.pattern)

    @cached_property
    def _encoded(self) -> _EncodingCache:
        return _EncodingCache(self.ranks)

    @cached_property
    def _step(self) -> Callable:
        """Cached decoder transition function from (state, token id) to (text, next state)."""
        bytes_by_id = {rank: token for token, rank in self.ranks.items()}

        @lru_cache(_STEP_CACHE_SIZE)
        def decode_token(state: utf8.PartialCharacter | None, token_id: int) -> tuple:
            return utf8.decode_incremental(state, bytes_by_id.get(token_id, b"\xff"))

        return decode_token

    @cached_property
    def _from_rest(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup tables for decoding each token id from the initial state.

        They hold the decoded text and whether it ends on a character boundary. The last entry
        is used for unknown ids.
        """
        steps = [
            self._step(None, token_id)
            for token_id in range(max(self.ranks.values()) + 2)
        ]
        return np.array([text for text, _ in steps], object), np.array(
            [not s for _, s in steps]
        )


@dataclass(frozen=True)
class _RowTokenizer:
    """Adapter that returns tokenizer results as row tuples for ``with_computed_columns``."""

    tokenizer: Tokenizer

    def encoded(self, text: str) -> tuple[np.ndarray]:
        return (self.tokenizer.encode(text),)

    def decoded(self, ids: list[int] | None) -> tuple[str]:
        return (self.tokenizer.decode(ids or ()),)

    def round_trip(self, text: str) -> tuple[np.ndarray, str]:
        ids = self.tokenizer.encode(text)
        return ids, self.tokenizer.decode(ids)


def encode_texts(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``token_ids`` for each row's full text; null or empty text gives an empty array."""
    return with_computed_columns(
        docs, sanitised_text(), _RowTokenizer(tokenizer).encoded, "token_ids array<int>"
    )


def decode_tokens(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column; a null array gives an empty string."""
    ids = transform("token_ids", lambda token_id: coalesce(token_id, lit(-1)))
    return with_computed_columns(
        encoded, ids, _RowTokenizer(tokenizer).decoded, "decoded string"
    )


def encode_and_decode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_tokens``, using one Python worker instead of two."""
    ddl = "token_ids array<int>, decoded string"
    return with_computed_columns(
        docs, sanitised_text(), _RowTokenizer(tokenizer).round_trip, ddl
    )
