"""Token counts of texts from the counts of their pre-tokens, without any token ids per text."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityreport.llm.bytepairs import byte_pairs, default_path
from cityreport.llm.skew import least_count
from cityreport.llm.storage import stored

# Tasks add up the uses of this many pre-tokens before they pass them on.
HELD_PIECES = 1_000_000
# Longer pre-tokens are never sent to all tasks.
SHORT_BYTES = 100
OPEN = "struct<known:long, open:array<struct<piece:string, times:int>>>"


def _uses(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Uses of every pre-token that isn't one vocabulary entry, added up within a task."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(path)
        uses: Counter[str] = Counter()
        flushed = lambda: pa.RecordBatch.from_arrays([pa.array(uses.keys(), pa.string()), pa.array(uses.values(), pa.int64())], ["piece", "uses"])
        for batch in batches:
            for text in batch.column(0):
                uses.update(t for t in pairs.split(text.as_py() or "") if t not in pairs.whole)
                if len(uses) >= HELD_PIECES:
                    yield flushed()
                    uses.clear()
        yield flushed()

    return scan


def piece_counts(texts: DataFrame, path: str) -> DataFrame:
    """piece, uses and n (its tokens) for each pre-token of a column of texts that isn't one vocabulary entry."""

    @F.arrow_udf("int")
    def n_tokens(pieces: pa.Array) -> pa.Array:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        return pa.array(map(len, byte_pairs(path).encoded(pieces.to_pylist())), pa.int32())

    uses = texts.mapInArrow(_uses(path), "piece string, uses long").groupBy("piece").agg(F.sum("uses").alias("uses"))
    return uses.select("piece", "uses", n_tokens("piece").alias("n"))


def with_token_counts(rows: DataFrame, text: str = "text", path: str | None = None, table_rows: int = 500_000) -> DataFrame:
    """All columns of rows but the text, with n_bytes (UTF-8) and n_tokens of the text.

    The vocabulary file's own library would give the same n_tokens, without begin or
    end tokens; the string of a special token counts as that token. Each distinct
    pre-token is encoded once. The `table_rows` most used ones go to all tasks as a
    table; the others meet their counts in a join, and every text sums up its own.

    A null or empty text has 0 bytes and tokens. Repeated rows are all kept, and an
    empty table gives none. Columns named n_bytes or n_tokens are replaced; other names
    can't clash. Rows must come in the same order when read again, as from a table.
    """
    path = path or default_path()
    kept = [c for c in rows.columns if c not in (text, "n_bytes", "n_tokens")]
    counts = stored(piece_counts(rows.select(text), path), "piece-counts")
    in_table = (F.col("uses") >= least_count(counts, "uses", table_rows)) & (F.octet_length("piece") <= SHORT_BYTES)
    common = counts.where(in_table).select("piece", "n").toArrow()
    table = rows.sparkSession.sparkContext.broadcast(dict(zip(common["piece"].to_pylist(), common["n"].to_pylist(), strict=True)))

    @F.arrow_udf(OPEN)
    def summed(texts: pa.Array) -> pa.Array:
        pairs, tokens_of = byte_pairs(path), table.value
        known, ends, pieces, times = [], [0], [], []
        for value in texts:
            found = pairs.split(value.as_py() or "")
            rare = [t for t in found if t not in pairs.whole]
            open_ = Counter(t for t in rare if t not in tokens_of)
            known.append(len(found) - len(rare) + sum(tokens_of.get(t, 0) for t in rare))
            pieces += open_.keys()
            times += open_.values()
            ends.append(len(pieces))
        items = pa.StructArray.from_arrays([pa.array(pieces, pa.string()), pa.array(times, pa.int32())], ["piece", "times"])
        return pa.StructArray.from_arrays([pa.array(known, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), items)], ["known", "open"])

    # Each text sends its open pre-tokens to the join, and one row of its own that carries the kept columns.
    numbered = rows.select(F.monotonically_increasing_id().alias("row"), F.struct(*kept).alias("kept"), F.octet_length(text).alias("size"), summed(text).alias("sum"))
    own = F.array(F.struct(F.lit(None).cast("string").alias("piece"), F.lit(0).alias("times")))
    sent = numbered.select("row", "kept", "size", "sum.known", F.inline(F.concat(own, F.col("sum.open"))))
    is_own = F.col("piece").isNull()
    # No pre-token has a space after another sign, so these keys meet nothing; they spread the texts' own rows.
    key = F.coalesce("piece", F.concat(F.lit("# "), F.pmod("row", F.lit(4096)).cast("string")))
    sent = sent.select(
        "row", key.alias("key"), "times", F.when(is_own, F.col("known")).alias("known"), F.when(is_own, F.col("size")).alias("size"),
        *[F.when(is_own, F.col("kept")[c]).alias(f"kept{n}") for n, c in enumerate(kept)],
    )
    joined = sent.join(counts.where(~in_table).select(F.col("piece").alias("key"), "n"), "key", "left")
    summed_up = joined.groupBy("row").agg(
        (F.sum("known") + F.coalesce(F.sum(F.col("times") * F.col("n")), F.lit(0))).alias("n_tokens"),
        F.coalesce(F.max("size"), F.lit(0)).cast("long").alias("n_bytes"),
        *[F.first(f"kept{n}", ignorenulls=True).alias(f"kept{n}") for n in range(len(kept))],
    )
    return summed_up.select(*[F.col(f"kept{n}").alias(c) for n, c in enumerate(kept)], "n_bytes", "n_tokens")
