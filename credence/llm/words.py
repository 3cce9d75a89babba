"""Words and word shingles of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of bytes other than ASCII white space; A-Z count as a-z.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19
BLOCK_TEXTS = 4096
_TEXT_BITS, _HASH_BITS = np.uint64(12), np.uint64(52)
_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 1 << 64)
_BLANK = re.compile(rb"\s")
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls."""
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, BLOCK_BYTES + 4096), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def span_hasher(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes the stretches of ``data`` between given starts and ends;
    equal bytes hash alike wherever they stand."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * _power(_BASE, len(data)), out=sums[1:])
    inverse = _power(_INVERSE, len(data) + 1)
    return lambda starts, ends: mix((sums[ends] - sums[starts]) * inverse[starts])


def word_spans(data: np.ndarray, space: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of bytes that the table ``space`` doesn't mark."""
    solid = np.zeros(len(data) + 2, dtype=bool)
    solid[1:-1] = ~space[data]
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    return edges[::2], edges[1::2]


def _hash_block(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start offset of every word in a block of bytes."""
    data = np.frombuffer(block, dtype=np.uint8)
    starts, ends = word_spans(data)
    return span_hasher(data)(starts, ends), starts


def _blocks(data: bytes) -> Iterator[tuple[int, bytes]]:
    """Offsets and pieces of about BLOCK_BYTES, cut at white space."""
    start = 0
    while len(data) - start > BLOCK_BYTES and (space := _BLANK.search(data, start + BLOCK_BYTES)):
        yield start, data[start:space.start()]
        start = space.start()
    yield start, data[start:]


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts, one after another, and each text's number of words."""
    data = b" ".join(texts)
    parts = [(_hash_block(block), start) for start, block in _blocks(data)]
    hashes = np.concatenate([h for (h, _), _ in parts])
    offsets = np.concatenate([s + start for (_, s), start in parts])
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    ends = np.searchsorted(offsets, text_ends)
    return hashes, np.diff(ends, prepend=0)


def shingle_sets(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's set of distinct ``size``-word shingles: the hashes, sorted
    within a text, and the number of them per text (at most BLOCK_TEXTS texts). A text with fewer words
    has its whole word sequence as its only shingle; one without words, none."""
    words, counts = word_hashes(texts)
    n = len(words)
    text = np.repeat(np.arange(len(texts)), counts)
    first = np.repeat(np.cumsum(counts) - counts, counts)
    index = np.arange(n)
    left = np.repeat(np.cumsum(counts), counts) - index
    padded = np.concatenate([words, np.zeros(size, dtype=np.uint64)])
    shingles = np.zeros(n, dtype=np.uint64)
    for j in range(size):
        word = padded[j:j + n]
        shingles = shingles * np.uint64(_BASE) + np.where(left > j, word, np.uint64(0))
    valid = (left >= size) | (index == first)
    # The text's number takes the top bits, so one plain sort groups and orders all.
    keys = (text[valid].astype(np.uint64) << _HASH_BITS) | (mix(shingles[valid]) >> _TEXT_BITS)
    keys.sort()
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    sizes = np.bincount((keys >> _HASH_BITS).astype(np.int64), minlength=len(texts))
    return keys << _TEXT_BITS, sizes


def text_blocks(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a text column into runs of about BLOCK_BYTES; null counts as empty.
    Yields the index of the first row and the texts' UTF-8 bytes."""
    block, start, held = [], 0, 0
    for i, value in enumerate(column.cast(pa.binary())):
        data = value.as_py() or b""
        if block and (held + len(data) > BLOCK_BYTES or len(block) == BLOCK_TEXTS):
            yield start, block
            block, start, held = [], i, 0
        block.append(data)
        held += len(data)
    if block:
        yield start, block


def text_slices(texts: pa.Array, size: int) -> Iterator[tuple[int, pa.Array]]:
    """Runs of texts of about ``size`` bytes each, without copying them, and where they start."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // size, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield start, texts.slice(start, end - start)
