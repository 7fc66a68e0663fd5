"""Words and hashes of whole Arrow text columns, computed with numpy.

Texts stay the UTF-8 bytes Arrow already holds; no Python string is made.
A-Z is lower-cased, other letters are left alone. A word is a run of bytes
other than space and the control characters 0x09 to 0x0D.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes of text handled at once, so that temporary arrays stay small.
SLICE_BYTES = 1 << 21

_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IN_WORD = np.ones(256, bool)
_IN_WORD[[0x20, *range(0x09, 0x0E)]] = False

_rng = np.random.default_rng(20240229)
_BYTE_VALUE = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


class Texts(NamedTuple):
    """Some documents: lower-cased bytes, and where each document starts
    (one offset more than documents)."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    start: np.ndarray
    end: np.ndarray
    #: Index of each document's first word, one entry more than documents.
    first: np.ndarray


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[slice, Texts]]:
    """The column in runs of whole documents of about ``limit`` bytes; a null
    is an empty text and a longer document a run of its own."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.binary()).cast(pa.large_binary())
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + n + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    low = 0
    while low < n:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1)
        part = offsets[low : high + 1]
        yield slice(low, high), Texts(_LOWER[data[part[0] : part[-1]]], part - part[0])
        low = high


def find_words(texts: Texts) -> Words:
    data, offsets = texts
    filled = offsets[:-1] < offsets[1:]
    inside = _IN_WORD[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    opens[heads], closes[tails] = inside[heads], inside[tails]
    start = np.flatnonzero(opens)
    return Words(start, np.flatnonzero(closes) + 1, np.searchsorted(start, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, SLICE_BYTES + 4096), base, np.uint64)
        table[0] = 1
        _powers[base] = table = np.cumprod(table, dtype=np.uint64)
    return table


def hash_words(texts: Texts, words: Words) -> np.ndarray:
    """A 64-bit hash of each word, from prefix sums of one polynomial."""
    n = len(texts.data) + 1
    sums = np.zeros(n, np.uint64)
    np.cumsum(_BYTE_VALUE[texts.data] * _power_table(_BASE, n)[: n - 1], out=sums[1:])
    return mix((sums[words.end] - sums[words.start]) * _power_table(_BASE_INVERSE, n)[words.start])


def shingle_sets(texts: Texts, width: int) -> list[np.ndarray]:
    """Each document's distinct shingles of ``width`` words as sorted hashes.
    A document with fewer words has one shingle, its whole word sequence; a
    document without words has none."""
    words = find_words(texts)
    hashes = hash_words(texts, words)
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    rolled = np.zeros(len(hashes), np.uint64)
    for i, factor in enumerate(factors):
        rolled += padded[i : i + len(hashes)] * factor
    rolled = mix(rolled)
    found = []
    for low, high in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if high - low >= width:
            found.append(np.unique(rolled[low : high - width + 1]))
        elif high > low:
            part = hashes[low:high] * factors[: high - low]
            found.append(mix(part.sum(dtype=np.uint64, keepdims=True) + np.uint64(high - low)))
        else:
            found.append(np.zeros(0, np.uint64))
    return found


def whole_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup Arrow batches sorted by the integer column ``key`` so that no
    run of equal keys is cut between two of them."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        keys = table[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield table.slice(0, cut)
        held = table.slice(cut)
    if held is not None:
        yield held
