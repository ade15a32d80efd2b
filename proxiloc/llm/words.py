"""Words of whole texts as arrays of 64-bit hashes, computed on the UTF-8 bytes with numpy.

A word is a longest run of characters other than the six ASCII white-space characters (space and
U+0009 to U+000D). These never occur inside a multi-byte UTF-8 character, so words can be cut on bytes.
"""

from __future__ import annotations

import numpy as np

#: Bytes hashed at a time; longer texts are cut at white space, so memory follows the number of words.
SEGMENT_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _powers(count: int) -> np.ndarray:
    out = np.full(count, _BASE)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(4096)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every output bit depends on every input bit (one to one)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _segment_hashes(data: np.ndarray) -> np.ndarray:
    """One hash per word of ``data``: its bytes as the coefficients of a polynomial, scrambled."""
    inside = ~_IS_SPACE[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    letters = data[inside].astype(np.uint64)
    letters += np.uint64(1)
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    longest = int(lengths.max())
    letters *= (_POWERS if longest <= len(_POWERS) else _powers(longest))[place]
    return mix(np.add.reduceat(letters, first))


def word_hashes(text: str | bytes | None, lower: bool = False) -> np.ndarray:
    """The hashes of a text's words in order; none for a null text. ``lower`` folds A-Z only."""
    if not text:
        return np.zeros(0, np.uint64)
    raw = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else text
    data = np.frombuffer(raw, np.uint8)
    if lower:
        data = _LOWER[data]
    if len(data) <= SEGMENT_BYTES:
        return _segment_hashes(data)
    parts, start = [], 0
    while start < len(data):
        end = min(start + SEGMENT_BYTES, len(data))
        while end < len(data):
            cut = np.flatnonzero(_IS_SPACE[data[end : end + SEGMENT_BYTES]])
            end = end + int(cut[0]) if len(cut) else min(end + SEGMENT_BYTES, len(data))
            if len(cut):
                break
        parts.append(_segment_hashes(data[start:end]))
        start = end
    return np.concatenate(parts)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive words; none if there are fewer words."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for offset in range(size):
        total *= _BASE
        total += words[offset : offset + count]
    return mix(total)
