"""Canonical Huffman codes of limited length for arrays of token ids.

The code lengths say everything: codes of one length are consecutive numbers
in order of id.  A stream is decoded through a table of all bit patterns of
the greatest length.  Every ``GROUP`` ids the stream notes how many bits they
took, so that many groups are decoded side by side.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Ids between two checkpoints.
GROUP = 64


class Codebook(NamedTuple):
    codes: np.ndarray  # by id
    lengths: np.ndarray  # by id; 0 for ids without a code
    symbols: np.ndarray  # by bit pattern of ``limit`` bits
    limit: int


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Lengths of the best prefix code with no code over ``limit`` bits (package-merge).

    An id without occurrences gets length 0, a lone id length 1.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) <= 1:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids need codes of more than {limit} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.int64)
    packages, single = np.zeros(0, np.int64), []
    for _ in range(limit):
        merged = np.concatenate([weights, packages])
        order = np.argsort(merged, kind="stable")
        single.append(order < len(weights))
        merged = merged[order]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take, found = 2 * len(weights) - 2, np.zeros(len(weights), np.uint8)
    for is_single in reversed(single):
        n = int(is_single[:take].sum())
        found[:n] += 1
        take = 2 * (take - n)
    lengths[used] = found
    return lengths


def codebook(lengths: np.ndarray) -> Codebook:
    """Codes and decoding table that follow from the lengths."""
    lengths = lengths.astype(np.int64)
    limit = max(1, int(lengths.max(initial=0)))
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    span = 1 << (limit - lengths[order])  # patterns that begin with the code
    first = np.cumsum(span) - span
    codes = np.zeros(len(lengths), np.uint64)
    codes[order] = first >> (limit - lengths[order])
    symbols = np.zeros(1 << limit, np.uint32)
    symbols[: span.sum()] = np.repeat(order, span)
    return Codebook(codes, lengths, symbols, limit)


def encode(ids: np.ndarray, book: Codebook) -> tuple[bytes, bytes]:
    """The ids as a bit stream, and the bits of each group of ids (16-bit numbers)."""
    n = book.lengths[ids]
    ends = np.cumsum(n)
    at = ends - n
    bits = book.codes[ids] << (64 - (at & 31) - n).astype(np.uint64)
    word, size = at >> 5, (int(ends[-1]) >> 5) + 2 if len(ids) else 0
    # Bits of different ids never overlap, so sums put them together; 32 bits are exact in a double.
    words = np.bincount(word, (bits >> np.uint64(32)).astype(np.float64), size)
    words += np.bincount(word + 1, (bits & np.uint64(0xFFFFFFFF)).astype(np.float64), size)
    marks = np.append(at[::GROUP], ends[-1:])
    return words.astype(">u4").tobytes(), np.diff(marks).astype("<u2").tobytes()


def decode(stream: bytes, groups: bytes, n: int, book: Codebook) -> np.ndarray:
    """The ``n`` ids of a bit stream, all groups side by side."""
    sizes = np.frombuffer(groups, "<u2").astype(np.int64)
    at = np.cumsum(sizes) - sizes
    # The last group may be short; what its lane reads beyond the end is cut off.
    spare = GROUP * book.limit // 32 + 2
    words = np.concatenate([np.frombuffer(stream, ">u4").astype(np.uint64), np.zeros(spare, np.uint64)])
    pairs = (words[:-1] << np.uint64(32)) | words[1:]
    out = np.empty((GROUP, len(at)), np.uint32)
    mask = np.uint64((1 << book.limit) - 1)
    for k in range(GROUP):
        pattern = (pairs[at >> 5] >> (64 - book.limit - (at & 31)).astype(np.uint64)) & mask
        out[k] = book.symbols[pattern]
        at += book.lengths[out[k]]
    return out.T.reshape(-1)[:n]
