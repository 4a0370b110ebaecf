"""Which tokens of two tokenizers meet: links between tokens that end together, counted over all texts."""

from __future__ import annotations

import functools
import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cityreport.llm.bytepairs import BytePairs, byte_pairs
from cityreport.llm.skew import joined_by_count
from cityreport.llm.storage import stored

# A task aligns texts of about this many bytes at once, in stretches of STRETCH bytes side by side.
# Ids and pre-tokens take tens of times the memory of their text while it is aligned.
BYTES_AT_ONCE = 1 << 20
STRETCH = 1024
# Ids of this many pre-tokens are remembered in each Python process.
REMEMBERED = 200_000


def lockstep(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of an A and a B token that end at the same byte, as two arrays of token places.

    Both arrays of ends rise strictly. The bytes are cut into equal stretches, each with
    its own pointers to the next A and the next B end. Every step moves the pointers of all
    stretches at once: the one that lags behind, or both where they meet. Stretches that have
    run out of ends leave the vector, so a long text takes no more steps than a short one.
    """
    if not len(ends_a) or not len(ends_b):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    borders = np.arange(0, max(ends_a[-1], ends_b[-1]) + STRETCH, STRETCH)
    first_a, first_b = np.searchsorted(ends_a, borders, "right"), np.searchsorted(ends_b, borders, "right")
    at_a, at_b, last_a, last_b = first_a[:-1], first_b[:-1], first_a[1:], first_b[1:]
    met_a, met_b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    while True:
        going = (at_a < last_a) & (at_b < last_b)
        if not going.all():
            at_a, at_b, last_a, last_b = at_a[going], at_b[going], last_a[going], last_b[going]
            if not len(at_a):
                break
        a, b = ends_a[at_a], ends_b[at_b]
        met = a == b
        met_a.append(at_a[met])
        met_b.append(at_b[met])
        at_a, at_b = at_a + (a <= b), at_b + (b <= a)
    met_a, met_b = np.concatenate(met_a), np.concatenate(met_b)
    order = np.argsort(met_a)
    return met_a[order], met_b[order]


@dataclass
class Aligned:
    """The tokens of some texts, and where they meet."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_links: np.ndarray
    groups: list[str]
    # Distinct (text, A id, B id) of the links, and how often each occurs.
    text_of_pair: np.ndarray
    pair_a: np.ndarray
    pair_b: np.ndarray
    times: np.ndarray


class Aligner:
    """Encodes texts with a byte-level BPE file (A) and a SentencePiece model (B), and aligns their tokens."""

    def __init__(self, path_a: str, path_b: str):
        self.a: BytePairs = byte_pairs(path_a, plain=True)
        self.b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        self.bytes_a = [self.a.bytes_of.get(i, b"") for i in range(max(self.a.bytes_of) + 1)]
        self.bytes_b = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        ]
        self.sizes_a, self.sizes_b = (np.array([*map(len, t)], np.int64) for t in (self.bytes_a, self.bytes_b))
        # Each id as text with the sign that follows it: A ids of both kinds, then B ids of all three.
        digits_a, digits_b = (np.array([*map(str, range(len(t)))], object) for t in (self.bytes_a, self.bytes_b))
        self.written = np.concatenate([digits_a + ",", digits_a + "|", digits_b + ",", digits_b + ";", digits_b])
        # The ids of pre-tokens are kept as the bytes of 32-bit numbers, which take a fraction of a list's memory.
        self.whole = {text: np.int32(i).tobytes() for text, i in self.a.whole.items()}
        self.known: dict[str, bytes] = dict(self.whole)
        self.a_spells = True

    def _ids_a(self, texts: Sequence[str]) -> list[bytes]:
        """A ids of texts; pre-tokens of several tokens are encoded once and remembered."""
        split = [self.a.split(text) for text in texts]
        if len(self.known) > REMEMBERED + len(self.whole):
            self.known = dict(self.whole)
        new = list(set().union(*split).difference(self.known))
        ids = self.a.encoded(new)
        # A text is spelled if all its pre-tokens are, so that only new ones need be compared.
        self.a_spells = self.a_spells and b"".join(map(self.bytes_a.__getitem__, chain.from_iterable(ids))) == "".join(new).encode()
        self.known.update((word, np.array(some, np.int32).tobytes()) for word, some in zip(new, ids, strict=True))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def align(self, texts: Sequence[str]) -> Aligned:
        """Texts without characters, or whose tokens don't spell them, have no tokens."""
        spaced = [" " + text for text in texts]
        ids_a, ids_b = self._ids_a(spaced), self.b.encode(list(texts), num_threads=1)
        for n, text in enumerate(spaced):
            data = text.encode()
            spelled = b"".join(map(self.bytes_b.__getitem__, ids_b[n])) == data
            if spelled and not self.a_spells:
                spelled = b"".join(map(self.bytes_a.__getitem__, np.frombuffer(ids_a[n], np.int32).tolist())) == data
            if len(text) == 1 or not spelled:
                ids_a[n], ids_b[n] = b"", []
        n_a, n_b = np.array([*map(len, ids_a)], np.int64) // 4, np.array([*map(len, ids_b)], np.int64)
        a, b = np.frombuffer(b"".join(ids_a), np.int32), np.fromiter(chain.from_iterable(ids_b), np.int32, n_b.sum())
        # Texts lie one after another, so the last tokens of each always meet.
        met_a, met_b = lockstep(np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b]))

        text_of = np.repeat(np.arange(len(texts)), n_a)[met_a]
        code = (text_of * len(self.sizes_a) + a[met_a]) * len(self.sizes_b) + b[met_b]
        code, times = np.unique(code, return_counts=True)
        pair, pair_b = np.divmod(code, len(self.sizes_b))
        text_of_pair, pair_a = np.divmod(pair, len(self.sizes_a))
        return Aligned(n_a, n_b, np.bincount(text_of, minlength=len(texts)), self._groups(a, b, met_a, met_b, n_a, n_b), text_of_pair, pair_a, pair_b, times)

    def _groups(self, a: np.ndarray, b: np.ndarray, met_a: np.ndarray, met_b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> list[str]:
        """Each text's groups, as a1,a2|b1;a3|b2,b3: the ids between two places where tokens of both end."""
        size_a, size_b = len(self.sizes_a), len(self.sizes_b)
        as_a, as_b = a.copy(), b + 2 * size_a
        as_a[met_a] += size_a
        as_b[met_b] += size_b
        ends_b = np.cumsum(n_b)
        as_b[ends_b[n_b > 0] - 1] += size_b  # nothing follows a text's last id
        # In a group, the A ids come before the B ids.
        out = np.empty(len(a) + len(b), np.int64)
        group_a, group_b = (np.repeat(np.arange(len(met)), np.diff(met, prepend=-1)) for met in (met_a, met_b))
        out[np.arange(len(a)) + np.concatenate(([0], met_b + 1))[group_a]] = as_a
        if len(b):
            out[np.arange(len(b)) + met_a[group_b] + 1] = as_b
        written = self.written[out].tolist()
        ends = np.cumsum(n_a + n_b).tolist()
        return ["".join(written[start:end]) for start, end in zip([0, *ends], ends)]


@functools.cache
def _aligner(path_a: str, path_b: str) -> Aligner:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Aligner(path_a, path_b)


RESULTS = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<struct<a:int, b:int, times:int>>"


def _align_batches(path_a: str, path_b: str, names: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def some_texts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """The batch in slices of about BYTES_AT_ONCE bytes of text."""
        start, size = 0, 0
        for n, length in enumerate(pc.binary_length(batch.column(batch.num_columns - 1)).to_pylist()):
            size += length or 0
            if size >= BYTES_AT_ONCE:
                yield batch.slice(start, n + 1 - start)
                start, size = n + 1, 0
        yield batch.slice(start)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(path_a, path_b)
        for some in (part for batch in batches for part in some_texts(batch) if part.num_rows):
            found = aligner.align([t or "" for t in some.column(some.num_columns - 1).to_pylist()])
            fields = [pa.array(v, pa.int32()) for v in (found.pair_a, found.pair_b, found.times)]
            ends = np.searchsorted(found.text_of_pair, np.arange(some.num_rows + 1)).astype(np.int32)
            pairs = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(fields, ["a", "b", "times"]))
            counts = [pa.array(v, pa.int64()) for v in (found.n_a, found.n_b, found.n_links, found.n_links)]
            yield pa.RecordBatch.from_arrays([*some.columns[:-1], *counts, pa.array(found.groups, pa.string()), pairs], names)

    return align


def with_alignment(rows: DataFrame, path_a: str, path_b: str, text: str = "text") -> DataFrame:
    """All columns of rows but the text, with how tokenizer A's tokens of it meet B's.

    A (byte-level BPE) reads a space and the text, B (SentencePiece) the text, before which
    it sets a space itself. Strings of special tokens are ordinary text. New columns:
    n_a, n_b: tokens; n_groups: stretches between bytes where tokens of both end;
    n_links: A and B tokens that end together, one pair for each group; groups: their ids
    as a1,a2|b1;a3|b2,b3; pairs: the distinct linked ids (a, b) and their times.

    Null and empty texts, and texts that the tokens don't spell (as B changes them), have no
    tokens: 0, '' and no pairs. Repeated rows are all kept; an empty table gives none.
    Existing columns with the new names are replaced.
    """
    new = T._parse_datatype_string(RESULTS)
    kept = [f for f in rows.schema.fields if f.name != text and f.name not in new.names]
    schema = T.StructType([*kept, *new.fields])
    return rows.select(*[f.name for f in kept], text).mapInArrow(_align_batches(path_a, path_b, schema.names), schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """a, b, count (links of the two ids in all texts) and best (whether no other A id has more with that b)."""
    counts = aligned.select(F.inline("pairs")).groupBy("a", "b").agg(F.sum("times").alias("count"))
    counts = stored(counts, "pair-counts")
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    # One row for each entry of B's vocabulary at most.
    return counts.join(F.broadcast(highest), "b").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))


def with_link_counts(aligned: DataFrame, table_rows: int = 500_000) -> DataFrame:
    """The rows of `with_alignment` without pairs, with n_best and count_sum.

    count_sum adds up, over the text's links, how often all texts link the same two ids;
    n_best counts those links whose ids are linked as often as any with the same B id.
    The pairs with most links, `table_rows` at most, go to all tasks; the others are joined by a shuffle.
    """
    numbered = stored(aligned.withColumn("link_row", F.monotonically_increasing_id()), "alignments")
    counts = stored(pair_counts(numbered), "pair-ranks")
    links = joined_by_count(numbered.select("link_row", F.inline("pairs")), counts, ["a", "b"], "count", table_rows)
    found = links.groupBy("link_row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum")
    )
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    kept = [c for c in aligned.columns if c not in ("pairs", "n_best", "count_sum")]
    return numbered.drop("pairs", "n_best", "count_sum").join(found, "link_row", "left").select(*kept, zero("n_best"), zero("count_sum"))
