"""Texts of a batch as one array of code points, for numpy work inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

# Words are runs of characters other than these.
WHITE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHARS_AT_ONCE = 1 << 17

_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX2 = np.uint64(0xC2B2AE3D27D4EB4F)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range, one to one."""
    values = values * _MIX
    values ^= values >> np.uint64(32)
    values *= _MIX2
    values ^= values >> np.uint64(29)
    return values


def portions(texts: Iterable[str | None], limit: int = CHARS_AT_ONCE) -> Iterator[list[str]]:
    """Consecutive lists of whole texts with about `limit` characters each; None becomes ''."""
    held: list[str] = []
    size = 0
    for text in texts:
        text = text if isinstance(text, str) else ""
        if held and size + len(text) > limit:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text) + 1
    if held:
        yield held


class Joined:
    """Code points of texts set one after another, each followed by one line feed."""

    def __init__(self, texts: Sequence[str]):
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.ends = np.cumsum(self.lengths + 1)
        self.starts = self.ends - self.lengths - 1
        joined = "\n".join(texts) + "\n"
        self.codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Number of the text that holds each position."""
        return np.searchsorted(self.ends, positions, "right")

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end position of every word."""
        codes = self.codes
        inside = np.empty(len(codes) + 1, bool)
        inside[0] = False
        np.logical_not((codes == 32) | ((codes >= 9) & (codes <= 13)), out=inside[1:])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        return edges[0::2], edges[1::2]

    def word_hashes(self, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash of each word's characters and their places."""
        if not len(starts):
            return np.empty(0, np.uint64)
        codes = self.codes if codes is None else codes
        lengths = ends - starts
        first = np.cumsum(lengths) - lengths
        place = np.arange(lengths.sum()) - np.repeat(first, lengths)
        chars = codes[np.repeat(starts, lengths) + place].astype(np.uint64)
        return mixed(np.add.reduceat(mixed((place.astype(np.uint64) << np.uint64(32)) + chars + np.uint64(1)), first))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of `width` neighbouring values."""
    count = max(0, len(values) - width + 1)
    out = np.zeros(count, np.uint64)
    for place in range(width):
        out = mixed(out + values[place : place + count])
    return out
