"""A training corpus from raw documents: filtered, without near copies and secrets, mixed and encoded.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame. sf_dir holds the tables
that a stage reads besides documents. All stages but the last return the columns of docs,
whatever these are; each stage names those that it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityreport.llm.duplicates import near_duplicates
from cityreport.llm.mixing import mix, word_count
from cityreport.llm.ngrams import score_column
from cityreport.llm.pieces import load_vocabulary, with_tokens
from cityreport.llm.secrets import redacted
from cityreport.llm.storage import Tables, read_table
from cityreport.llm.toxicity import train_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is under 1/2; those without a text stay. Needs doc_id and text.

    All stay if the labels of docs don't hold both toxic and other ones, as nothing
    then tells them apart.
    """
    model = train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    if not len(model.features):
        return docs
    return docs.where(score_column(model, "text") < 0.5)


# Texts of a corpus are near copies from this similarity on, in per cent.
NEAR = 80


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, and one row of each id; documents without an id stay.

    Needs doc_id and text.
    """
    heads = near_duplicates(docs, percent=NEAR).where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.where("doc_id is not null").join(heads, "doc_id", "left_semi")
    columns = [F.col(c) for c in docs.columns]
    nth = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.xxhash64("text"), F.xxhash64(*columns)))
    once = kept.select(F.struct(*columns).alias("row"), nth.alias("nth")).where("nth = 1").select("row.*")
    return once.unionByName(docs.where("doc_id is null"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their texts masked. Needs text; n_chars is counted anew where there is one."""
    clean = docs.withColumn("text", redacted("text"))
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mixture of sources takes it: not at all, once or twice. Needs doc_id, source and text."""
    packed = docs.select(F.struct("*").alias("document"), "doc_id", "source")
    mixed = mix(packed, word_count("document.text"))
    return mixed.select("document", F.explode(F.expr("array_repeat(1, copies)"))).select("document.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document. Needs doc_id, lang, source and text."""
    tokens = with_tokens(docs.select("doc_id", "lang", "source", "text"), load_vocabulary())
    return tokens.select("doc_id", "lang", "source", F.size("tokens").alias("n_tokens"), "tokens")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("sentencepiece", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over documents; what a stage returns is written and read again for the next one."""
    docs = read_table(spark, sf_dir, "documents")
    written = Tables(spark)
    for name, stage in STAGES[:-1]:
        docs = written.add(stage(spark, docs, sf_dir), name)
        written.keep_last()
    return STAGES[-1][1](spark, docs, sf_dir)
