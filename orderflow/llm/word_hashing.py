"""64-bit hashes of words and word shingles for batches of texts, computed with numpy inside Spark tasks."""

from __future__ import annotations

import numpy as np

#: Bytes that separate words when words are runs without white space: space and \t \n \v \f \r.
WHITE_SPACE = b" \t\n\v\f\r"
#: Texts are hashed in pieces of about this many bytes, so memory does not follow the longest text.
_PIECE = 1 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (multiply and xor-shift rounds)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)
_POWERS = np.cumprod(np.full(4096, _MULTIPLIER, dtype=np.uint64))
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def word_hashes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and where each text's words begin (one more entry than texts).

    A-Z are lower-cased; null texts have no words.
    """
    joined = b"\n".join(t or b"" for t in texts).translate(_FOLD) + b"\n"
    data = np.frombuffer(joined, dtype=np.uint8)
    separates = np.zeros(256, dtype=bool)
    separates[list(WHITE_SPACE)] = True
    hashes, starts_at = [], []
    at = 0
    while at < len(data):
        end = at + _PIECE
        while end < len(data) and not separates[data[end - 1]]:
            end += 1
        piece = data[at:end]
        gap = separates[piece]
        edge = np.flatnonzero(np.diff(np.concatenate(([True], gap, [True])).view(np.int8)))
        starts, ends = edge[::2], edge[1::2]
        if len(starts):
            # Each byte's place in its word, so a word's hash does not depend on the white space before it.
            place = np.arange(len(piece)) - np.repeat(np.concatenate(([0], starts)), np.diff(np.concatenate(([0], starts, [len(piece)]))))
            value = _BYTE_VALUE[piece] * _POWERS[place & 4095]
            value[gap] = 0
            sums = np.add.reduceat(value, starts)
            hashes.append(mix(sums + (ends - starts).astype(np.uint64)))
            starts_at.append(starts + at)
        at = end
    lengths = np.fromiter((len(t or b"") + 1 for t in texts), dtype=np.int64, count=len(texts))
    bounds = np.concatenate(([0], np.cumsum(lengths)))
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts_at), bounds)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; a shorter, non-empty text gives one hash of all its words."""
    if not len(words):
        return words
    width = min(size, len(words))
    total = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        total = (total ^ words[k : k + len(total)]) * _MULTIPLIER + np.uint64(k)
        total ^= total >> np.uint64(29)
    return mix(total)


def shingle_sets(texts: list[bytes | None], size: int) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, sorted."""
    words, at = word_hashes(texts)
    runs = shingle_hashes(words, size) if len(words) >= size else words
    bounds = zip(at[:-1].tolist(), at[1:].tolist(), strict=True)
    return [np.unique(runs[a : b - size + 1] if b - a >= size else shingle_hashes(words[a:b], size)) for a, b in bounds]
