"""Words and word shingles of many texts at once, as numpy arrays.

Texts arrive in Arrow batches.  ``text_blocks`` cuts a batch into blocks of a
few megabytes, and the functions here work on a whole block: the bytes of its
texts end to end, with one offset per text.  A word is a run of bytes of one
class, and is known by a 64-bit hash of its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


class Texts(NamedTuple):
    """UTF-8 bytes of several texts; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Hash, text number, first byte and end byte of each word, in order."""

    hashes: np.ndarray
    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def texts_of(column: pa.Array) -> Texts:
    """The bytes and offsets of a string column; NULL counts as empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if len(column) == 0:
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Texts(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def text_blocks(
    batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut batches into runs of rows with about ``limit`` bytes of text each.

    A longer text is never cut: it makes a block of its own.
    """
    for batch in batches:
        texts = texts_of(batch.column(text))
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(texts.offsets, texts.offsets[at] + limit, "right")) - 1
            to = min(max(to, at + 1), batch.num_rows)
            lo, hi = texts.offsets[at], texts.offsets[to]
            yield batch.slice(at, to - at), Texts(texts.data[lo:hi], texts.offsets[at : to + 1] - lo)
            at = to


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that near values become unrelated."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    n = 1 << bits
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


@lru_cache(maxsize=8)
def _byte_values(lower: bool) -> np.ndarray:
    values = np.arange(256, dtype=np.uint64)
    if lower:
        values[65:91] += np.uint64(32)
    return mixed(values + np.uint64(0x51ED2701))


def prefix_hashes(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """Sums from which ``span_hashes`` gets the hash of any run of bytes."""
    forward, _ = _powers(max(12, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values(lower)[data] * forward[: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte runs ``[starts, ends)``, equal for equal bytes."""
    _, back = _powers(max(12, int(len(sums) - 1).bit_length()))
    return mixed((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is True outside the given inclusive byte ranges."""
    table = np.ones(256, bool)
    for lo, hi in ranges:
        table[lo : hi + 1] = False
    return table


#: Words are separated by the space and the control characters 9 to 13.
NOT_SPACE = byte_class((0x20, 0x20), (0x09, 0x0D))


def words_of(texts: Texts, inside: np.ndarray = NOT_SPACE, lower: bool = True) -> Words:
    """The words of each text; ``lower`` reads A-Z as a-z."""
    data, offsets = texts
    word = np.zeros(len(data) + 1, bool)
    word[:-1] = inside[data]
    first = word[:-1].copy()
    first[1:] &= ~word[:-2]
    last = word[:-1] & ~word[1:]
    # A word never runs on into the next text.
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = word[cuts]
    last[cuts - 1] = word[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = span_hashes(prefix_hashes(data, lower), starts, ends)
    text = np.searchsorted(offsets, starts, "right") - 1
    return Words(hashes, text, starts, ends)


def shingles_of(words: Words, n_texts: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``size`` words, and where each text's runs start.

    A text with fewer words has one run, all its words; one without words has none.
    Text ``i`` has the hashes ``[bounds[i]:bounds[i + 1]]``, in order, with repeats.
    """
    counts = np.bincount(words.text, minlength=n_texts)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    first_word = np.concatenate([[0], np.cumsum(counts)])
    text = np.repeat(np.arange(n_texts), runs)
    at = np.arange(bounds[-1]) - bounds[text] + first_word[text]
    left = first_word[text + 1] - at  # words from here to the end of the text
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    hashes = np.zeros(len(at), np.uint64)
    for k in range(size):
        there = padded[at + k]
        there[left <= k] = 0
        hashes = mixed(hashes * np.uint64(_BASE) + there)
    return hashes, bounds


def rolling_hashes(sums: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each place on, as by ``span_hashes``; empty if there are fewer bytes."""
    n = max(0, len(sums) - size)
    _, back = _powers(max(12, int(len(sums) - 1).bit_length()))
    return mixed((sums[size:] - sums[:n]) * back[:n] + np.uint64(size))
