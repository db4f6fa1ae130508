"""An incremental UTF-8 decoder, implemented as a state machine over byte chunks of any size."""

from typing import NamedTuple

REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"

# After these lead bytes the second byte has a narrower range (Unicode Standard, table 3-7).
_SECOND_BYTE_RANGES = {
    0xE0: (0xA0, 0xBF),
    0xED: (0x80, 0x9F),
    0xF0: (0x90, 0xBF),
    0xF4: (0x80, 0x8F),
}


class PartialCharacter(NamedTuple):
    """An incomplete character that needs ``missing`` more bytes, the next in ``[low, high]``."""

    bits: int
    missing: int
    low: int = 0x80
    high: int = 0xBF


def decode_incremental(
    state: PartialCharacter | None, data: bytes
) -> tuple[str, PartialCharacter | None]:
    """Decode ``data`` and return the text and the new state, which is None at a character boundary.

    Each invalid byte or truncated sequence becomes one replacement character.
    """
    characters = []
    for byte in data:
        if state and state.low <= byte <= state.high:
            state = PartialCharacter(state.bits << 6 | byte & 0x3F, state.missing - 1)
            if not state.missing:
                characters.append(chr(state.bits))
                state = None
            continue
        if state:
            characters.append(REPLACEMENT_CHAR)
            state = None
        if 0xC2 <= byte <= 0xF4:
            missing = 1 + (byte >= 0xE0) + (byte >= 0xF0)
            state = PartialCharacter(
                byte & (0x3F >> missing), missing, *_SECOND_BYTE_RANGES.get(byte, ())
            )
        else:
            characters.append(chr(byte) if byte < 0x80 else REPLACEMENT_CHAR)
    return "".join(characters), state
