"""Pre-tokenization with a vocabulary's split pattern, pinned to one Unicode version.

The set of letters and digits changes with each Unicode version, but token ids must stay stable.
tiktoken uses Unicode 16, so characters assigned in later versions are treated as symbols.
"""

import sys
from collections.abc import Iterable
from functools import cache

import numpy as np
import regex

from buycast.llm.texts import CHUNK_CHARS, code_points, chunk_text

# Code points and inclusive ranges that became letters or digits after Unicode 16.
_NEWER_UNICODE_ALPHANUMERICS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_PLACEHOLDER_CODE_POINT = np.uint32(ord("\N{REPLACEMENT CHARACTER}"))


@cache
def _newer_unicode_mask() -> np.ndarray:
    mask = np.zeros(sys.maxunicode + 1, bool)
    for entry in _NEWER_UNICODE_ALPHANUMERICS.split():
        bounds = [int(hex_code, 16) for hex_code in entry.split("-")]
        mask[bounds[0] : bounds[-1] + 1] = True
    return mask


def _replace_newer_unicode(piece: str) -> str:
    codes = code_points(piece)
    is_newer = _newer_unicode_mask().take(codes)
    if not is_newer.any():
        return piece
    return (
        np.where(is_newer, _PLACEHOLDER_CODE_POINT, codes).tobytes().decode("utf-32-le")
    )


def iter_matches(pattern: regex.Pattern, text: str) -> Iterable[str]:
    """Return all matches in ``text`` in order. Long texts are matched lazily to limit memory."""
    masked = (
        text
        if text.isascii()
        else "".join(map(_replace_newer_unicode, chunk_text(text)))
    )
    if len(text) <= CHUNK_CHARS and masked == text:
        return pattern.findall(text, concurrent=False)
    return (
        text[slice(*match.span())]
        for match in pattern.finditer(masked, concurrent=False)
    )
