"""SentencePiece encoding and decoding with a byte-pair model, by suffix-array matching.

The texts of a batch are indexed together: every piece of the vocabulary is looked
up in one suffix array, its occurrences become edges between text positions, and the
edges are relaxed in the order of their positions.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cityreport.llm.textarrays import portions

SPACE = "▁"
# No piece continues over a space or a line feed, so a text is encoded unit by unit.
_UNIT = re.compile(f"{SPACE}+[^{SPACE}\n]*|\n[^{SPACE}\n]*")
CHARS_AT_ONCE = 1 << 20
# Units indexed together, and units remembered before the older half is dropped.
UNITS_AT_ONCE = 15_000
UNITS_KEPT = 200_000
ROWS_AT_ONCE = 400
# Units with more characters are relaxed on their own, as a step over all units would then hold few edges.
LONG_UNIT = 1_000
EDGES_AT_ONCE = 1 << 16
_NEVER = np.int64(1) << 40


@dataclass
class Vocabulary:
    """Pieces of a byte-pair model, and how each comes about by merges.

    `left` and `right` are the two parts last merged into a piece (-1 for single
    characters) and `time` is when that happens while a text is encoded, as the
    number of the merge. `merges` holds left * size + right for all pairs that make
    a piece, `made` the pieces they make.
    """

    pieces: list[str]
    rank: np.ndarray
    left: np.ndarray
    right: np.ndarray
    time: np.ndarray
    merges: np.ndarray
    made: np.ndarray
    bytes_from: int
    usable: np.ndarray


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a SentencePiece byte-pair model with byte fallback; by default piece_bpe_32k.model in the folder TOKENIZER_DIR.

    A model with pieces that continue over a space or a line feed is refused.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    size = model.get_piece_size()
    pieces = [model.id_to_piece(i) for i in range(size)]
    plain = [not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) for i in range(size)]
    ids = {p: i for i, p in enumerate(pieces) if plain[i]}
    if any("\n" in p or SPACE in p.lstrip(SPACE) for p in ids):
        raise ValueError("the model has pieces that continue over a space or a line feed")
    order = np.argsort([-model.get_score(i) for i in range(size)], kind="stable")
    rank = np.empty(size, np.int64)
    rank[order] = np.arange(size)
    left, right, time = np.full(size, -1), np.full(size, -1), np.full(size, -1)
    usable = np.zeros(size, bool)
    merges = []
    for piece, i in sorted(ids.items(), key=lambda item: len(item[0])):
        merges += [(ids[piece[:k]] * size + ids[piece[k:]], i) for k in range(1, len(piece)) if piece[:k] in ids and piece[k:] in ids]
        steps = merged(piece, ids, rank)
        usable[i] = len(steps[0]) == 1
        if usable[i] and len(piece) > 1:
            left[i], right[i] = steps[1]
            time[i] = max(rank[i], time[left[i]], time[right[i]])
    keys, made = np.array(sorted(merges), np.int64).reshape(-1, 2).T
    return Vocabulary(pieces, rank, left, right, time, keys, made, model.piece_to_id("<0x00>"), usable)


def merged(text: str, ids: dict[str, int], rank: np.ndarray) -> tuple[list[str], tuple[int, int]]:
    """The pieces a short text ends as when the best pair is merged again and again, and the last pair."""
    parts, last = list(text), (-1, -1)
    while True:
        found = [(rank[ids[a + b]], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ids]
        if not found:
            return parts, last
        k = min(found)[1]
        last = (ids[parts[k]], ids[parts[k + 1]])
        parts[k : k + 2] = [parts[k] + parts[k + 1]]


def unit_names(text: str) -> list[str]:
    """The units of a text, which starts with a space of its own: those after spaces without the last space before them, those after a line feed with it."""
    if not text:
        return []
    if not text.startswith(" ") and "  " not in text and " \n" not in text and SPACE not in text:
        return text.replace("\n", " \n").split(" ") if text[0] != "\n" else ["", *text.replace("\n", " \n")[1:].split(" ")]
    return [unit.removeprefix(SPACE) for unit in _UNIT.findall(SPACE + text.replace(" ", SPACE))]


class Encoder:
    """Encodes and decodes texts; remembers the units it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.v = v = vocabulary
        self.size = len(v.pieces)
        self.ids = {p: i for i, p in enumerate(v.pieces) if v.usable[i]}
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.fits: dict[tuple[int, int], bool] = {}
        used = np.flatnonzero(v.usable)
        self.used = used[np.argsort([len(v.pieces[i]) for i in used], kind="stable")]
        self.lengths = np.array([len(v.pieces[i]) for i in self.used])
        self.longest = int(self.lengths.max())
        self.letters = np.zeros((len(used), self.longest), np.int64)
        for row, i in zip(self.letters, self.used, strict=True):
            row[: len(v.pieces[i])] = list(map(ord, v.pieces[i]))
        self.raw = [p.encode() for p in v.pieces]
        for b in range(256):
            self.raw[v.bytes_from + b] = bytes([b])

    def fit(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Whether two neighbouring pieces stay apart while their text is encoded.

        Goes back in time from the finished pieces, undoing the later of the two
        merges at the border. They join if the parts that touch there make a piece
        before either part is used up on its own side. Where times are equal the
        text is merged step by step.
        """
        v = self.v
        pairs, back = np.unique(before.astype(np.int64) * self.size + after, return_inverse=True)
        a, b = pairs // self.size, pairs % self.size
        apart, unsure = np.ones(len(pairs), bool), np.zeros(len(pairs), bool)
        until_a, until_b = np.full(len(pairs), _NEVER), np.full(len(pairs), _NEVER)
        live = np.arange(len(pairs))
        while len(live):
            x, y = a[live], b[live]
            at = np.minimum(np.searchsorted(v.merges, x * self.size + y), len(v.merges) - 1)
            joins = v.merges[at] == x * self.size + y
            when = np.maximum(v.rank[v.made[at]], np.maximum(v.time[x], v.time[y]))
            end = np.minimum(until_a[live], until_b[live])
            apart[live[joins & (when < end)]] = False
            unsure[live[joins & (when == end)]] = True
            undo_a = v.time[x] >= v.time[y]
            unsure[live[(v.time[x] == v.time[y]) & (v.time[x] >= 0)]] = True
            rest = apart[live] & ~unsure[live] & (np.where(undo_a, v.left[x], v.left[y]) >= 0)
            some, undo_a, x, y = live[rest], undo_a[rest], x[rest], y[rest]
            until_a[some] = np.where(undo_a, v.time[x], until_a[some])
            until_b[some] = np.where(undo_a, until_b[some], v.time[y])
            a[some] = np.where(undo_a, v.right[x], x)
            b[some] = np.where(undo_a, y, v.left[y])
            live = some
        for i in np.flatnonzero(unsure & apart):
            pair = divmod(int(pairs[i]), self.size)
            if pair not in self.fits:
                first, second = (v.pieces[p] for p in pair)
                self.fits[pair] = merged(first + second, self.ids, v.rank)[0] == [first, second]
            apart[i] = self.fits[pair]
        return apart[back]

    def edges(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and piece of every occurrence of every piece in the text."""
        # Order all suffixes by as many characters as the longest piece has, doubling the length compared.
        # The first key packs as many characters as fit into 62 bits.
        letters = np.zeros(int(codes.max()) + 1, np.int64)
        letters[codes] = 1
        rank = np.cumsum(letters)[codes]
        bits = int(rank.max()).bit_length()
        width = min(62 // bits, self.longest)
        ahead = np.concatenate([rank, np.zeros(width, np.int64)])
        key = np.zeros(len(codes), np.int64)
        for place in range(width):
            key = (key << bits) | ahead[place : place + len(codes)]
        suffixes = np.argsort(key)
        while width < self.longest:
            rank = np.empty_like(key)
            rank[suffixes] = np.cumsum(np.diff(key[suffixes], prepend=-1) != 0)
            key = rank * (len(codes) + 1)
            key[:-width] += rank[width:]
            suffixes = np.argsort(key)
            width *= 2
        padded = np.concatenate([codes, np.zeros(self.longest, codes.dtype)])
        low, high = np.zeros(len(self.used), np.int64), np.full(len(self.used), len(codes), np.int64)
        for depth in range(self.longest):
            some = np.flatnonzero((self.lengths > depth) & (low < high))
            letter = self.letters[some, depth]
            bounds = []
            for above in (0, 1):  # first suffix with this letter or a later one, then with a later one
                a, b = low[some], high[some].copy()
                while len(a) and (a < b).any():
                    middle = (a + b) // 2
                    less = (padded[suffixes[np.minimum(middle, len(codes) - 1)] + depth] < letter + above) & (a < b)
                    a, b = np.where(less, middle + 1, a), np.where(less, b, np.minimum(middle, b))
                bounds.append(a)
            low[some], high[some] = bounds
        count = np.maximum(high - low, 0)
        place = np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
        return suffixes[place].astype(np.int32), np.repeat(self.lengths.astype(np.int32), count), np.repeat(self.used.astype(np.int32), count)

    def relax_alone(self, start: np.ndarray, length: np.ndarray, piece: np.ndarray) -> tuple[list[int], list[int]]:
        """Ends and pieces of the encoding of one unit, from all its edges.

        All pairs of edges that meet are judged first, many at once; the walk over the
        positions then only looks them up.
        """
        order = np.lexsort((start, start + length))
        start, end, piece = start[order].astype(np.int64), (start + length)[order], piece[order].astype(np.int64)
        first, after = np.searchsorted(end, start), np.searchsorted(end, start, "right")
        apart: set[int] = set()
        for some in range(0, len(start), EDGES_AT_ONCE):
            low, count = first[some : some + EDGES_AT_ONCE], (after - first)[some : some + EDGES_AT_ONCE]
            before = piece[np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)]
            then = np.repeat(piece[some : some + EDGES_AT_ONCE], count)
            pairs = np.unique((before * self.size + then)[(before >= 0) & (then >= 0)])
            apart.update(pairs[self.fit(pairs // self.size, pairs % self.size)].tolist())
        size = int(end[-1]) + 1
        last, came = [-2] * size, [-1] * size
        for s, e, p in zip(start.tolist(), end.tolist(), piece.tolist()):
            if came[e] < 0 and (last[s] < 0 or p < 0 or last[s] * self.size + p in apart):
                last[e], came[e] = p, s
        ends, at = [], size - 1
        while at > 0:
            ends.append(at)
            at = came[at]
        return ends, [last[e] for e in ends]

    def learn(self, names: list[str]) -> None:
        """Encode units not met before, given by their names."""
        units = [name if name.startswith("\n") else SPACE + name for name in names]
        joined = "\0".join(units) + "\0"
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        lengths = np.fromiter(map(len, units), np.int64, len(units))
        begins = np.cumsum(lengths + 1) - lengths - 1
        start, length, piece = self.edges(codes)
        # A character that is no piece is an edge of its own, and never merges.
        single = np.zeros(len(codes), bool)
        single[start[length == 1]] = True
        single[begins + lengths] = True
        odd = np.flatnonzero(~single)
        start, length, piece = (np.concatenate(x, dtype=np.int32, casting="same_kind") for x in ((start, odd), (length, np.ones_like(odd)), (piece, np.full_like(odd, -1))))
        offset = start - np.repeat(begins, lengths + 1).astype(np.int32)[start]
        found = []
        long = np.flatnonzero(lengths > LONG_UNIT)
        for i in long.tolist():
            inside = np.flatnonzero((start >= begins[i]) & (start < begins[i] + lengths[i]))
            ends, pieces = self.relax_alone(offset[inside], length[inside], piece[inside])
            found.append((np.full(len(ends), i), begins[i] + np.array(ends), np.array(pieces)))
        if len(long):
            rest = np.repeat(lengths <= LONG_UNIT, lengths + 1)[start]
            start, length, piece, offset = start[rest], length[rest], piece[rest], offset[rest]
        short = np.flatnonzero(lengths <= LONG_UNIT)
        order = np.argsort(offset)
        start, length, piece = start[order], length[order], piece[order]
        last, came = np.full(len(codes) + 1, -3, np.int64), np.zeros(len(codes) + 1, np.int64)
        last[begins] = -2
        steps = np.searchsorted(offset[order], np.arange(lengths[short].max(initial=0) + 1))
        for first, end in zip(steps, steps[1:]):
            s, n, p = start[first:end], length[first:end], piece[first:end]
            before = last[s]
            good = before != -3
            both = np.flatnonzero((before >= 0) & (p >= 0))
            if len(both):
                good[both] = self.fit(before[both], p[both])
            s, n, p = s[good], n[good], p[good]
            last[s + n], came[s + n] = p, s
        # Walk all these units back from their ends at once.
        at, owner = (begins + lengths)[short], short
        while len(at):
            found.append((owner, at, last[at]))
            at = came[at]
            more = at > begins[owner]
            at, owner = at[more], owner[more]
        owner, at, piece = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(at, kind="stable")
        piece, at = piece[order].astype(np.int32), at[order]
        ends = np.cumsum(np.bincount(owner, minlength=len(units)))
        whole = piece.tobytes()
        unknown = set(np.searchsorted(ends, np.flatnonzero(piece < 0), "right").tolist())
        for i, (name, first, end) in enumerate(zip(names, [0, *ends[:-1].tolist()], ends.tolist(), strict=True)):
            if i in unknown:
                ids = [[p] if p >= 0 else [self.v.bytes_from + b for b in chr(codes[e - 1]).encode("utf-8", "replace")] for p, e in zip(piece[first:end].tolist(), at[first:end].tolist())]
                self.known[name] = np.array(list(chain.from_iterable(ids)), np.int32).tobytes()
            else:
                self.known[name] = whole[4 * first : 4 * end]

    def encode(self, texts: Sequence[str | None]) -> Iterator[np.ndarray]:
        for some in portions(texts, CHARS_AT_ONCE):
            if len(self.known) > UNITS_KEPT:
                self.known, self.older = {}, self.known
            split = list(map(unit_names, some))
            found = [list(map(self.known.get, names)) for names in split]
            new = {name for names, ids in zip(split, found, strict=True) if None in ids for name, i in zip(names, ids, strict=True) if i is None}
            self.known |= {name: self.older[name] for name in new if name in self.older}
            unmet = [name for name in new if name not in self.known]
            for first in range(0, len(unmet), UNITS_AT_ONCE):
                self.learn(unmet[first : first + UNITS_AT_ONCE])
            for names, ids in zip(split, found, strict=True):
                yield np.frombuffer(b"".join(map(self.known.__getitem__, names) if None in ids else ids), np.int32)

    def decode(self, ids: Sequence[int]) -> str:
        text = b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "replace").replace(SPACE, " ")
        return text[1:] if text.startswith(" ") else text


_encoders: dict[int, Encoder] = {}


def _encoder(vocabulary: Vocabulary) -> Encoder:
    """One encoder per vocabulary and Python worker."""
    key = hash((len(vocabulary.pieces), vocabulary.made.tobytes(), tuple(vocabulary.pieces[-50:])))
    if key not in _encoders:
        _encoders[key] = Encoder(vocabulary)
    return _encoders[key]


def with_tokens(rows: DataFrame, vocabulary: Vocabulary, text_column: str = "text") -> DataFrame:
    """The rows with their text replaced by `tokens` (array of int) and `exact`.

    Tokens are the ids that SentencePiece gives the whole text; exact tells whether
    they decode to the same text. Null and empty texts have no tokens and are exact.
    Existing columns named tokens or exact are replaced. An empty table gives no rows.
    """
    kept = [f for f in rows.schema.fields if f.name not in (text_column, "tokens", "exact")]
    schema = T.StructType([*kept, T.StructField("tokens", T.ArrayType(T.IntegerType())), T.StructField("exact", T.BooleanType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                some = batch.slice(first, ROWS_AT_ONCE)
                texts = [t or "" for t in some.column(text_column).to_pylist()]
                found = list(encoder.encode(texts))
                exact = [encoder.decode(ids.tolist()) == text for ids, text in zip(found, texts, strict=True)]
                ends = np.cumsum([0, *map(len, found)])
                tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found)))
                yield pa.RecordBatch.from_arrays([*(some.column(f.name) for f in kept), tokens, pa.array(exact)], schema.names)

    return rows.select(*[f.name for f in kept], text_column).mapInArrow(encode, schema)


def decoded(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """The text of each array of token ids; null for null.

    Encoding and decoding gives every text back, but for the character U+2581, which
    the pieces use for a space and which comes back as one.
    """

    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        encoder = _encoder(vocabulary)
        return rows.map(lambda r: None if r is None else encoder.decode(r.tolist()))

    return decode(ids)
