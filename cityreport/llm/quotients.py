"""Counting quotient filters: exact counters of packed numbers, small enough to send and merge.

A key of `width` bits is permuted one to one and split: its top bits, the quotient,
choose a bucket, and all its other bits, the remainder, are kept. Only the length of
each bucket's run stands for the quotients. Nothing is hashed away, so the keys can be
read back and two keys never share a counter.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

_ODD = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def _mask(bits: int) -> np.uint64:
    return np.uint64((1 << bits) - 1)


def permuted(keys: np.ndarray, width: int) -> np.ndarray:
    """Keys below 2**width (at most 64), spread over the same range one to one."""
    half = np.uint64((width + 1) // 2)
    for odd in _ODD:
        keys = (keys * np.uint64(odd)) & _mask(width)
        keys = keys ^ (keys >> half)
    return keys


def restored(keys: np.ndarray, width: int) -> np.ndarray:
    """The keys that `permuted` was given."""
    half = np.uint64((width + 1) // 2)
    for odd in reversed(_ODD):
        keys = keys ^ (keys >> half)
        keys = (keys * np.uint64(pow(odd, -1, 1 << 64))) & _mask(width)
    return keys


def summed(low: np.ndarray, high: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct (low, high) pairs with the sums of their counts."""
    if not len(low):
        return low, high, counts
    order = np.argsort(low, kind="stable")
    if high.any():
        order = order[np.lexsort((high[order], low[order]))]
    low, high = low[order], high[order]
    first = np.flatnonzero(np.concatenate(([True], (low[1:] != low[:-1]) | (high[1:] != high[:-1]))))
    return low[first], high[first], np.add.reduceat(counts[order], first)


def _planes(values: np.ndarray) -> bytes:
    """Numbers as bytes, all first bytes before all second ones, so that unused high bytes compress to nothing."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).reshape(-1)


@dataclass
class Filter:
    """Counters of keys of up to 96 bits: low 64 bits permuted within `width`, and the rest in `high`.

    runs: length of the bucket of each quotient from `first` on; low: remainders, sorted in each run.
    """

    width: int
    quotient_bits: int
    first: int
    runs: np.ndarray
    low: np.ndarray
    high: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, low: np.ndarray, high: np.ndarray, width: int, quotient_bits: int, counts: np.ndarray | None = None) -> Filter:
        """Counts of keys, each with its low bits below 2**width."""
        counts = np.ones(len(low), np.int64) if counts is None else counts
        return cls._from_sorted(*summed(permuted(low, width), high, counts), width, quotient_bits, 0, 1 << quotient_bits)

    @classmethod
    def _from_sorted(cls, low: np.ndarray, high: np.ndarray, counts: np.ndarray, width: int, quotient_bits: int, first: int, buckets: int) -> Filter:
        rest = width - quotient_bits
        runs = np.bincount((low >> np.uint64(rest)).astype(np.int64) - first, minlength=buckets)
        return cls(width, quotient_bits, first, runs.astype(np.uint32), low & _mask(rest), high, counts)

    def _permuted_keys(self) -> np.ndarray:
        quotients = np.repeat(np.arange(self.first, self.first + len(self.runs), dtype=np.uint64), self.runs)
        return (quotients << np.uint64(self.width - self.quotient_bits)) | self.low

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """The low and high bits of every key, as they were counted."""
        return restored(self._permuted_keys(), self.width), self.high

    def shards(self, bits: int) -> Iterable[tuple[int, dict[str, bytes]]]:
        """The filter cut by the top bits of its quotients into 2**bits parts; empty ones are left out."""
        per_shard = len(self.runs) >> bits
        ends = np.cumsum(self.runs.reshape(-1, per_shard).sum(1, dtype=np.int64))
        start = 0
        for shard, end in enumerate(ends.tolist()):
            if end > start:
                part = slice(start, end)
                runs = self.runs[shard * per_shard : (shard + 1) * per_shard]
                yield shard, {"runs": _planes(runs), "low": _planes(self.low[part]), "high": _planes(self.high[part]), "counts": _planes(self.counts[part])}
            start = end

    @classmethod
    def merged(cls, shard: int, bits: int, parts: Iterable[dict[str, bytes]], width: int, quotient_bits: int) -> Filter:
        """The filter of all keys of one shard, from the parts that several filters have there."""
        buckets = 1 << (quotient_bits - bits)
        keys, high, counts = [], [], []
        for part in parts:
            low = _from_planes(part["low"], np.uint64)
            high.append(_from_planes(part["high"], np.uint32))
            counts.append(_from_planes(part["counts"], np.int64))
            runs = _from_planes(part["runs"], np.uint32)
            keys.append(cls(width, quotient_bits, shard * buckets, runs, low, high[-1], counts[-1])._permuted_keys())
        joined = summed(np.concatenate(keys), np.concatenate(high), np.concatenate(counts))
        return cls._from_sorted(*joined, width, quotient_bits, shard * buckets, buckets)
