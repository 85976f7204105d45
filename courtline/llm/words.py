"""Words of many texts at once, as 64-bit hashes.

A word is a maximal run of word bytes; A-Z count as a-z.  All texts of an
Arrow array are hashed together with a few numpy passes over their bytes: the
hash of a word is a polynomial over its bytes, read off a running sum.
Different words share a hash with a chance of about 2**-60 a pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_ONE = np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_STEP = 1 << 20


def _classes(separators: set[int]) -> np.ndarray:
    """Value of each byte inside a word, 0 for separators."""
    values = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + _ONE
    for upper in range(ord("A"), ord("Z") + 1):
        values[upper] = values[upper + 32]
    values[list(separators)] = 0
    return values


WHITE_SPACE = {0x20, *range(0x09, 0x0E)}
# Words split at white space only.
SPACED = _classes(WHITE_SPACE)
# Words of digits, letters and all non-ASCII characters; ASCII punctuation separates.
ALPHANUMERIC = _classes({*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)})


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, _STEP + 1)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), _STEP + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


def hash_words(texts: pa.Array, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of all words in order, index of each text's first word plus the total)."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if pa.types.is_large_string(texts.type) else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    if not len(texts) or data is None or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    hashes, starts, at = [], [], 0
    while at < len(data):
        stop = _cut(data, classes, offsets, at)
        values = classes[data[at:stop]]
        inside = values != 0
        fresh = np.zeros(stop - at + 1, bool)  # where a word cannot continue
        first, last = np.searchsorted(offsets, [at, stop])
        fresh[offsets[first:last] - at] = True
        fresh[0] = fresh[-1] = True
        fresh[1:-1] |= ~inside[:-1]
        begin = np.flatnonzero(inside & fresh[:-1])
        fresh[1:-1] |= ~inside[1:]
        end = np.flatnonzero(inside & fresh[1:]) + 1
        up, down = (_UP, _DOWN) if stop - at <= _STEP else (_powers(_BASE, stop - at), _powers(int(_DOWN[1]), stop - at))
        sums = np.zeros(stop - at + 1, np.uint64)
        np.cumsum(values * up[:stop - at], out=sums[1:])
        hashes.append(mix((sums[end] - sums[begin]) * down[begin]))
        starts.append(begin + at)
        at = stop
    return np.concatenate(hashes), np.append(np.searchsorted(np.concatenate(starts), offsets[:-1]),
                                             sum(map(len, hashes)))


def _cut(data: np.ndarray, classes: np.ndarray, offsets: np.ndarray, at: int) -> int:
    """End of the next piece of about ``_STEP`` bytes that splits no word."""
    size = _STEP
    while at + size < len(data):
        text_start = int(offsets[np.searchsorted(offsets, at + size, side="right") - 1])
        gaps = np.flatnonzero(classes[data[max(at, text_start):at + size]] == 0)
        cut = max(at, text_start) + int(gaps[-1]) + 1 if len(gaps) else text_start
        if cut > at:
            return cut
        size *= 2
    return len(data)


def runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, by its first word (runs may cross texts)."""
    n = max(0, len(words) - length + 1)
    out = np.full(n, length, np.uint64)
    for i in range(length):
        out = out * np.uint64(0xC2B2AE3D27D4EB4F) + words[i:i + n]
    return mix(out)


def shingles(words: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of every text, and where each text's begin.

    A text with fewer words than ``length``, but not none, has one shingle: all
    its words.
    """
    count = np.diff(first)
    number = np.where(count >= length, count - length + 1, np.minimum(count, 1))
    begin = np.concatenate([[0], np.cumsum(number)])
    position = np.repeat(first[:-1] - begin[:-1], number) + np.arange(begin[-1])
    whole = runs(words, length)
    out = whole[np.minimum(position, max(0, len(whole) - 1))] if len(whole) else np.zeros(begin[-1], np.uint64)
    for n in range(1, length):
        short = np.flatnonzero(count == n)
        if len(short):
            out[begin[short]] = runs(words, n)[first[short]]
    return out, begin
