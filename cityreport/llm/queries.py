"""Each text operator applied to its whole table, with production settings.

Functions take (spark, folder), where folder holds the tables as <name>.parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityreport.llm import chat, mixing, secrets, sharding
from cityreport.llm.alignment import with_alignment, with_link_counts
from cityreport.llm.bytepairs import default_path
from cityreport.llm.duplicates import near_duplicates
from cityreport.llm.extraction import main_text, train_extractor
from cityreport.llm.neighbours import nearest
from cityreport.llm.ngrams import score_column
from cityreport.llm.phrases import phrases
from cityreport.llm.pieces import load_vocabulary, with_tokens
from cityreport.llm.quality import COUNTS, train_quality, with_quality
from cityreport.llm.storage import new_folder, read_table, stored
from cityreport.llm.tokencounts import with_token_counts
from cityreport.llm.toxicity import train_toxicity


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, as found in 8 written shards of equal row counts and equal source mixture."""
    written = new_folder(spark, "shards")
    sharding.write_table_in_shards(read_table(spark, folder, "documents"), written, shards=8)
    text = F.coalesce("text", F.lit(""))
    return spark.read.parquet(written).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, base rule, model score and verdict for every document."""
    documents = read_table(spark, folder, "documents")
    model = train_quality(documents, read_table(spark, folder, "labels"))
    found = with_quality(documents.select("doc_id", "text"), model)
    return found.select("doc_id", *[f"quality.{c}" for c in (*COUNTS, "base_failed", "kept", "score")])


def _held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, from a model that never saw the held-out fifth of the labels."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~_held_out(F.col("doc_id")))
    scored = documents.select("doc_id", score_column(train_toxicity(documents, labels), "text").alias("score"))
    return scored.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Every conversation formatted for training, and digests of what can be read back from it."""
    out = chat.format_conversations(turns)
    back = chat.read_turns("formatted")
    told = F.array_join(F.transform(back, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = chat.learned_text("segments")
    return out.select(
        "conv_id",
        F.size(back).cast("long").alias("n_turns"),
        F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )


def mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a written mixture of all sources holds."""
    documents = read_table(spark, folder, "documents")
    mixed = mixing.table_copies(documents)
    written = stored(mixing.taken_documents(documents, mixed), "mixture")
    held = written.groupBy("file", "row").agg(F.sum(mixing.word_count("document.text")).alias("taken"))
    return mixed.join(held, ["file", "row"], "left").select(
        F.col("document_id").alias("doc_id"), F.col("mix_size").alias("size"), "source_size", "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "source", "copies",
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of all credentials in every document, with counts of the plain kinds."""
    found = read_table(spark, folder, "documents").select("doc_id", secrets.secret_spans("text").alias("found"))
    plain = F.filter("found", lambda s: s["kind"].isin("assign", "access", "hex"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(secrets.span_text(plain).cast("binary"), 256).alias("base_sha256"),
        secrets.span_text(F.col("found")).alias("spans"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    pages = read_table(spark, folder, "pages")
    return pages.select("page_id", "url", main_text("html", train_extractor()).alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one.

    Neighbours are first looked for along the curves, then in every other stretch that may
    hold a nearer one, so none is missed.
    """
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20, exact=True)


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to; the first of each group stays."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def document_tokens(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    found = with_tokens(read_table(spark, folder, "documents").select("doc_id", "text"), load_vocabulary(model))
    return found.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), "tokens", "exact")


def document_token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Size and token count of every document, and whether it is longer than 512 tokens."""
    counted = with_token_counts(read_table(spark, folder, "documents").select("doc_id", "text"), path=vocabulary)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language."""
    return phrases(read_table(spark, folder, "documents").select("lang", "text"))


def document_alignment(spark: SparkSession, folder: str, vocabulary_a: str | None = None, vocabulary_b: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers meet in every document, with a digest of the groups they form."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    aligned = with_alignment(documents, vocabulary_a or default_path(), vocabulary_b or default_path("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256)).alias("groups_sha256")
    counted = with_link_counts(aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "pairs"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
