"""Hashed words of whole texts, computed on Arrow buffers with NumPy.

A word is a run of characters other than space and the controls tab to
carriage return; A-Z counts as a-z. The helpers read the UTF-8 bytes of an
Arrow string column directly, so no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is cut between words.
BLOCK = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.arange(256)
_SEPARATOR = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUES = mix((np.arange(1, 257, dtype=np.uint64)) * np.uint64(_BASE))[_LOWER]
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def text_bytes(texts: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text, without copying; null counts as empty."""
    if not len(texts):
        return
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], width)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    valid = texts.is_valid().to_numpy(zero_copy_only=False)
    for i in range(len(texts)):
        yield data[offsets[i] : offsets[i + 1]] if valid[i] else data[:0]


def _blocks(data: np.ndarray) -> Iterator[np.ndarray]:
    """Pieces of one text of about BLOCK bytes that end between words."""
    start = 0
    while len(data) - start > BLOCK:
        gaps = np.flatnonzero(_SEPARATOR[data[start + BLOCK // 2 : start + BLOCK]])
        end = start + BLOCK // 2 + int(gaps[-1]) + 1 if len(gaps) else None
        if end is None:  # one very long word: go on to its end
            step = start + BLOCK
            while step < len(data) and not _SEPARATOR[data[step : step + BLOCK]].any():
                step += BLOCK
            if step >= len(data):
                break
            end = step + int(np.flatnonzero(_SEPARATOR[data[step : step + BLOCK]])[0]) + 1
        yield data[start:end]
        start = end
    yield data[start:]


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) byte positions of the words of a piece of text."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_SEPARATOR[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[0::2], edges[1::2]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range (A-Z as a-z): equal words give equal hashes wherever they stand."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(data: np.ndarray) -> np.ndarray:
    """One 64-bit hash per word of a whole text, in order."""
    parts = [hash_spans(block, *word_spans(block)) for block in _blocks(data)]
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One hash per run of n words; a shorter text gives one hash of all its words, an empty one none."""
    size = min(n, len(words))
    if not size:
        return words
    total = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        total += words[i : len(words) - size + 1 + i] * np.uint64(2 * i + 0x632BE59BD9B4E01B)
        total = mix(total)
    return total
