"""Phrases whose words stand together more often than their parts' frequencies explain."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityreport.llm.quotients import Filter, summed
from cityreport.llm.storage import stored

# Words, and the signs that no phrase reaches across; on UTF-8 bytes, which keep these signs apart from other characters.
WORD_OR_BREAK = re.compile(rb"[.,;:!?\x0A-\x0D]|[^\x20\x09.,;:!?\x0A-\x0D]+")
BREAKS = b".,;:!?\n\x0b\x0c\r"
CHUNK_BYTES = 4 << 20
# N-grams that one filter counts, and that one merging task gets, about.
FILTER_KEYS = 1 << 20
SHARD_KEYS = 1 << 20
# Words whose n-grams are packed and summed at once.
WORDS_AT_ONCE = 1 << 17
SLICES = 4096

CHUNK = "chunk long, words binary, entries array<struct<lang:string, word:string, times:long>>"
SHARD = "shard int, runs binary, low binary, high binary, counts binary"
GRAM = "w1 long, w2 long, w3 long, a long"


class _Numbers(dict):
    """Numbers given to keys as they come up, from 1; 0 for breaks."""

    def __init__(self, keys: list[tuple[str, bytes]], lang: str):
        super().__init__({bytes([b]): 0 for b in BREAKS})
        self.keys_seen, self.lang = keys, lang

    def __missing__(self, word: bytes) -> int:
        self.keys_seen.append((self.lang, word))
        self[word] = number = len(self.keys_seen)
        return number


def _chunk(number: int, numbers: list[int], keys: list[tuple[str, bytes]]) -> pa.RecordBatch:
    """One row: the words of many texts as places in the chunk's own dictionary, most used words first."""
    local = np.array(numbers, np.uint32)
    times = np.bincount(local, minlength=len(keys) + 1)[1:]
    order = np.argsort(-times, kind="stable")
    place = np.zeros(len(keys) + 1, np.uint32)
    place[order + 1] = np.arange(1, len(keys) + 1)
    entries = pa.StructArray.from_arrays(
        [pa.array([keys[i][0] for i in order], pa.string()), pa.array([keys[i][1] for i in order], pa.binary()).cast(pa.string()), pa.array(times[order], pa.int64())],
        ["lang", "word", "times"],
    )
    columns = [pa.array([number], pa.int64()), pa.array([place[local].tobytes()], pa.binary()), pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), entries)]
    return pa.RecordBatch.from_arrays(columns, ["chunk", "words", "entries"])


def _read_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts (lang, text) as chunks of numbered words."""
    number = TaskContext.get().partitionId() << 32
    numbers: list[int] = []
    keys: list[tuple[str, bytes]] = []
    known: dict[str, _Numbers] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1), strict=True):
            data = (text.as_py() or "").encode().lower()  # of bytes, only A-Z change
            lang = lang.as_py()
            if lang not in known:
                known[lang] = _Numbers(keys, lang)
            numbers += map(known[lang].__getitem__, WORD_OR_BREAK.findall(data))
            numbers.append(0)
            size += len(data)
            if size >= CHUNK_BYTES:
                yield _chunk(number, numbers, keys)
                number, numbers, keys, known, size = number + 1, [], [], {}, 0
    if keys:
        yield _chunk(number, numbers, keys)


def _packed(words: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """All runs of two and three word ids as numbers: the low 64 bits, and those above. Id 0 ends a run; a pair's first id is 0."""
    words = words.astype(np.uint64)
    first, second, third = words[:-2], words[1:-1], words[2:]
    pairs = (second > 0) & (third > 0)
    whole = pairs & (first > 0)
    low = (second << np.uint64(bits)) | third
    triple = low[whole] | (first[whole] << np.uint64(2 * bits))
    above = first[whole] >> np.uint64(64 - 2 * bits)
    return np.concatenate((low[pairs], triple)), np.concatenate((np.zeros(pairs.sum(), np.uint32), above.astype(np.uint32)))


def _count_grams(bits: int, shard_bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Chunks with the ids of their frequent words, as filters of n-gram counts cut into shards."""
    width = min(64, 3 * bits)
    quotient_bits = min(shard_bits + 8, width)

    def flushed(held: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        low, high, counts = (np.concatenate(x) for x in zip(*held, strict=True))
        held.clear()
        rows = [{"shard": shard, **part} for shard, part in Filter.of(low, high, width, quotient_bits, counts).shards(shard_bits)]
        types = [("shard", pa.int32()), *[(c, pa.binary()) for c in ("runs", "low", "high", "counts")]]
        return pa.RecordBatch.from_pylist(rows, pa.schema(types))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for batch in batches:
            for row in range(batch.num_rows):
                words, places, ids = (batch.column(n)[row] for n in range(3))
                local = np.frombuffer(words.as_py(), np.uint32)
                id_of = np.zeros(int(local.max(initial=0)) + 1, np.uint32)
                id_of[places.values.to_numpy()] = ids.values.to_numpy()
                # A zero before the first word lets its pair count; the last word is followed by one already.
                known = np.concatenate((np.zeros(1, np.uint32), id_of[local]))
                for start in range(0, len(known), WORDS_AT_ONCE):
                    low, high = _packed(known[start : start + WORDS_AT_ONCE + 2], bits)
                    held.append(summed(low, high, np.ones(len(low), np.int64)))
                    if sum(len(low) for low, _, _ in held) >= FILTER_KEYS:
                        yield flushed(held)
        if held:
            yield flushed(held)

    return count


def _merge_shards(bits: int, shard_bits: int, least: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    width = min(64, 3 * bits)

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        merged = Filter.merged(int(parts["shard"].iloc[0]), shard_bits, parts.to_dict("records"), width, min(shard_bits + 8, width))
        low, high = merged.keys()
        often = merged.counts >= least
        low, high, mask = low[often], high[often].astype(np.uint64), np.uint64((1 << bits) - 1)
        first = ((low >> np.uint64(2 * bits)) | (high << np.uint64(64 - 2 * bits))) & mask
        parts_of = {"w1": first, "w2": (low >> np.uint64(bits)) & mask, "w3": low & mask, "a": merged.counts[often]}
        return pd.DataFrame({name: values.astype(np.int64) for name, values in parts_of.items()})

    return merge


def _numbered(words: DataFrame) -> DataFrame:
    """words with id: 1, 2, ... without a gap, counted within slices of a hash."""
    sliced = words.withColumn("slice", F.pmod(F.xxhash64("lang", "word"), F.lit(SLICES)))
    sizes = sliced.groupBy("slice").agg(F.count(F.lit(1)).alias("rows"))
    before = sizes.select("slice", (F.sum("rows").over(Window.orderBy("slice")) - F.col("rows")).alias("before"))
    nth = F.row_number().over(Window.partitionBy("slice").orderBy("lang", "word"))
    return sliced.withColumn("nth", nth).join(F.broadcast(before), "slice").select("lang", "word", "f", (F.col("before") + F.col("nth")).alias("id"))


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 * a * a / (left * right)), exact."""
    wide = lambda c: c.cast("decimal(15,0)")
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * wide(a) * wide(a), wide(left) * wide(right))


def gram_counts(rows: DataFrame, text: str, lang: str, least: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Frequent n-grams (w1, w2, w3, a), frequent words (lang, word, f, id) and each lang's number of words (lang, n).

    The ids of a pair are w2 and w3, and its w1 is 0.
    """
    texts = rows.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")), text)
    chunks = stored(texts.mapInArrow(_read_words, CHUNK), "word-chunks")
    entries = chunks.select("chunk", F.posexplode("entries").alias("place", "entry")).select("chunk", (F.col("place") + 1).alias("place"), "entry.*")
    words = stored(entries.groupBy("lang", "word").agg(F.sum("times").alias("f")), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))

    frequent = stored(_numbered(words.where(F.col("f") >= least)), "frequent-words")
    size = frequent.agg(F.count(F.lit(1)).alias("words"), F.coalesce(F.sum("f"), F.lit(0)).alias("uses")).first()
    bits = max(1, size["words"].bit_length())
    if bits > 31:
        raise ValueError(f"{size['words']} frequent words don't fit in 31 bits; raise `least`")
    shard_bits = min((2 * size["uses"] // SHARD_KEYS).bit_length(), 3 * bits, 20)

    ids = entries.select("chunk", "place", "lang", "word").join(frequent.select("lang", "word", "id"), ["lang", "word"])
    ids = ids.groupBy("chunk").agg(F.collect_list(F.struct("place", "id")).alias("ids"))
    known = chunks.select("chunk", "words").join(ids, "chunk").select("words", "ids.place", "ids.id")
    shards = known.mapInArrow(_count_grams(bits, shard_bits), SHARD)
    grams = shards.groupBy("shard").applyInPandas(_merge_shards(bits, shard_bits, least), GRAM)
    return stored(grams, "frequent-grams"), frequent, totals


def phrases(rows: DataFrame, text: str = "text", lang: str = "lang", least: int = 10, top: int = 2000, covered: int = 50) -> DataFrame:
    """The `top` phrases of two or three words of each lang: lang, rank, phrase, a, l, r, n and score.

    Texts are lower-cased (A-Z) and cut at .,;:!? and line ends; white space parts words.
    A phrase counts from `least` uses on (a). Its score is a million times a * a / (l * r),
    rounded down, where l and r are the uses of its two parts, at the cut that makes it
    lowest, the first of these if tied. n is the number of words of the lang. A phrase is
    left out if a longer one that counts holds it and has `covered` per cent of its uses or more.
    Ties in rank go to the more used phrase, then to the one that sorts first.

    A null lang is 'und'; null and empty texts have no words. Repeated rows count each
    time. An empty table, or one without frequent phrases, gives no rows. Other columns don't matter.
    """
    grams, words, totals = gram_counts(rows, text, lang, least)
    pairs = grams.where("w1 = 0").select(F.col("w2").alias("x"), F.col("w3").alias("y"), "a")
    triples = grams.where("w1 > 0")

    def word(n: str) -> DataFrame:
        return words.select(F.col("id").alias(n), F.col("word").alias(f"{n}_word"), F.col("f").alias(f"{n}_f"), F.col("lang").alias(f"{n}_lang"))

    inside = triples.select(F.inline(F.array(F.struct(F.col("w1").alias("x"), F.col("w2").alias("y"), "a"), F.struct(F.col("w2").alias("x"), F.col("w3").alias("y"), "a"))))
    longest = inside.groupBy("x", "y").agg(F.max("a").alias("longer"))
    kept_pairs = pairs.join(longest, ["x", "y"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
    of_two = kept_pairs.join(word("x"), "x").join(word("y"), "y").select(
        F.col("x_lang").alias("lang"), F.concat_ws(" ", "x_word", "y_word").alias("phrase"), "a",
        F.col("x_f").alias("l"), F.col("y_f").alias("r"), _score(F.col("a"), F.col("x_f"), F.col("y_f")).alias("score"),
    )

    part = lambda x, y, name: pairs.select(F.col("x").alias(x), F.col("y").alias(y), F.col("a").alias(name))
    cut = triples.join(part("w1", "w2", "first_two"), ["w1", "w2"]).join(part("w2", "w3", "last_two"), ["w2", "w3"])
    for n in ("w1", "w2", "w3"):
        cut = cut.join(word(n), n)
    early = F.struct(_score(F.col("a"), F.col("w1_f"), F.col("last_two")).alias("score"), F.lit(1).alias("k"), F.col("w1_f").alias("l"), F.col("last_two").alias("r"))
    late = F.struct(_score(F.col("a"), F.col("first_two"), F.col("w3_f")).alias("score"), F.lit(2).alias("k"), F.col("first_two").alias("l"), F.col("w3_f").alias("r"))
    of_three = cut.withColumn("cut", F.least(early, late)).select(
        F.col("w1_lang").alias("lang"), F.concat_ws(" ", "w1_word", "w2_word", "w3_word").alias("phrase"), "a", "cut.l", "cut.r", "cut.score"
    )

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = of_two.unionByName(of_three).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
