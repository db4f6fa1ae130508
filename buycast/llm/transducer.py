"""Byte-pair encoding (BPE) merges as a lazily determinised finite-state transducer.

A token sequence is the BPE encoding of its bytes if and only if each adjacent pair is the encoding
of its own bytes (Berglund, Martens and van der Merwe, 2024). A nondeterministic transducer can
therefore guess each token boundary and validate the token against its predecessor. A deterministic
state is the set of active hypotheses, each with its pending tokens. Tokens are emitted once they
are a common prefix of all hypotheses, so the lookahead depends on the vocabulary rather than the
input length.
"""

import marshal
from array import array
from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise

type Tokens = tuple[int, ...]
# A tokenization hypothesis: the completed tokens and a byte prefix of the next token.
type Guess = tuple[Tokens, bytes]

_START_STATE = 0
_PAIR_CACHE_SIZE = 2**15
# An arc is a packed integer. From low to high bits: room for the next byte, target state, output.
_STATE_STEP = 256
_OUTPUT_SHIFT = 32
_STATE_MASK = 2**_OUTPUT_SHIFT - 1


def pack_token_ids(ids: Tokens) -> bytes:
    """Pack token ids as 32-bit integers in native byte order."""
    return array("i", ids).tobytes()


class MergeTransducer:
    """Transducer from bytes to token ids. Its state cache resets on reaching ``max_states``.

    Each state's last hypothesis ends on a token boundary, and its tokens are the state's final
    output at end of input. Hypotheses for all states share one buffer and each arc is a packed
    integer, which keeps memory use to a few hundred bytes per state.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_states: int = 250_000):
        self._ranks = ranks
        self._spellings = {rank: token for token, rank in ranks.items()}
        self._beginnings = {
            token[:end] for token in ranks for end in range(1, len(token))
        }
        self._max_states = max_states
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        self._arcs: dict[int, int] = {}
        self._forget()

    def encode(self, data: bytes) -> bytes:
        """Encode ``data`` in one left-to-right pass, returning ids in ``pack_token_ids`` format."""
        get_arc = self._arcs.get
        state = _START_STATE
        emitted = []
        for byte in data:
            state = get_arc(state + byte) or self._add_arc(state, byte)
            if state > _STATE_MASK:
                emitted.append(self._outputs[state >> _OUTPUT_SHIFT])
                state &= _STATE_MASK
        emitted.append(self._endings[state // _STATE_STEP])
        return b"".join(emitted)

    @property
    def lookahead(self) -> int:
        """Maximum number of bytes consumed but not yet emitted by any cached state."""
        return max(
            sum(len(self._spellings[t]) for t in array("i", ids))
            for ids in self._endings
        )

    def _forget(self) -> None:
        self._arcs.clear()
        self._outputs, self._output_numbers = [b""], {(): 0}
        self._endings, self._guesses, self._guess_bounds = (
            [],
            bytearray(),
            array("q", [0]),
        )
        self._states: dict[bytes, int] = {}
        self._state_of([((), b"")], 0)

    def _add_arc(self, state: int, byte: int) -> int:
        symbol = bytes([byte])
        index = state // _STATE_STEP
        previous = marshal.loads(
            self._guesses[slice(*self._guess_bounds[index : index + 2])]
        )
        extended = [(tokens, prefix + symbol) for tokens, prefix in previous]
        hypotheses = [
            hypothesis for hypothesis in extended if hypothesis[1] in self._beginnings
        ]
        hypotheses.append((self._ending(extended), b""))
        min_tokens = min(hypotheses)[0]
        max_tokens = max(hypotheses)[0]
        n_common = 0
        while (
            n_common < len(min_tokens) and min_tokens[n_common] == max_tokens[n_common]
        ):
            n_common += 1

        if max(len(self._states), len(self._arcs) // 3) >= self._max_states:
            self._forget()
            state = self._state_of(previous, 0)
        arc = self._state_of(hypotheses, n_common)
        if n_common:
            arc += self._output_number(min_tokens[:n_common]) << _OUTPUT_SHIFT
        self._arcs[state + byte] = arc
        return arc

    def _output_number(self, tokens: Tokens) -> int:
        if tokens not in self._output_numbers:
            self._output_numbers[tokens] = len(self._outputs)
            self._outputs.append(pack_token_ids(tokens))
        return self._output_numbers[tokens]

    def _state_of(self, hypotheses: list[Guess], n_emitted: int) -> int:
        """Get or create the state for ``hypotheses`` after dropping ``n_emitted`` leading tokens.

        All hypotheses cover the same bytes, so the last one is enough to identify the state.
        """
        final_output = pack_token_ids(hypotheses[-1][0][n_emitted:])
        if final_output not in self._states:
            self._states[final_output] = len(self._endings) * _STATE_STEP
            self._endings.append(final_output)
            remaining = [(tokens[n_emitted:], prefix) for tokens, prefix in hypotheses]
            self._guesses += marshal.dumps(remaining)
            self._guess_bounds.append(len(self._guesses))
        return self._states[final_output]

    def _ending(self, hypotheses: list[Guess]) -> Tokens:
        """Return the tokens of the only hypothesis that is valid if a token ends at this byte."""
        return next(
            (*tokens, self._ranks[prefix])
            for tokens, prefix in hypotheses
            if prefix in self._ranks and self._may_follow(tokens[-1:], prefix)
        )

    def _stay_apart(self, previous: Tokens, token: bytes) -> bool:
        """Check if merging by ascending rank yields ``previous`` (0 or 1 tokens), then ``token``."""
        expected = [*map(self._spellings.get, previous), token]
        parts = [bytes([byte]) for byte in b"".join(expected)]
        while merges := [
            (self._ranks[merged], index)
            for index, (left, right) in enumerate(pairwise(parts))
            if (merged := left + right) in self._ranks
        ]:
            _, index = min(merges)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == expected
