"""From raw documents to packed training sequences.

Each stage takes what the one before it kept and returns the columns of
``documents``; the last returns token pieces with their places in sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import jaccard, language, line_runs, packing, passages
from churnlens.llm.common import read_table, stored, tokenizer_file


def _with_text_left(before: DataFrame, after: DataFrame) -> DataFrame:
    """``after`` with fresh lengths, without documents that lost all their text.

    Documents that had no text to begin with stay.
    """
    whole = after.withColumn("n_chars", F.when(F.col("text").isNotNull(), F.char_length("text")).cast("long"))
    return whole.where((F.trim(F.coalesce("text", F.lit(" "))) != "") | (F.size("__removed") == 0)).select(*before.columns)


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents in no known language and sets ``lang`` to the language found."""
    model = language.fit(docs, "doc_id", "text", "lang")
    found = docs.withColumn("__found", language.identify(spark, model, F.col("text")))
    kept = found.where((F.col("__found.lang") != language.UNKNOWN) & (F.col("__found.score") >= 0.5))
    return kept.withColumn("lang", F.col("__found.lang")).select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deletes runs of lines that an earlier document holds."""
    return _with_text_left(docs, line_runs.drop_repeated_runs(docs, removed="__removed"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of near copies."""
    groups = jaccard.similar_documents(docs)
    return docs.join(groups.where("id != component").select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_anti").select(*docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes passages that an earlier document holds."""
    return _with_text_left(docs, passages.drop_repeated_passages(docs, removed="__removed"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenises the documents and packs them into sequences of 2048 tokens."""
    pieces = packing.token_pieces(docs, "doc_id", "text", tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("byte_bpe_50k.json"))
    return packing.pack(pieces)


STAGES = [
    ("identify_language", identify_language),
    ("remove_repeated_lines", remove_repeated_lines),
    ("keep_one_of_near_copies", keep_one_of_near_copies),
    ("remove_repeated_passages", remove_repeated_passages),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``, each written before the next one starts."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
