"""Prepares a corpus for language-model training: toxic texts go, near copies go, personal data is masked, and the rest
is packed into training sequences.

Each stage takes the session, the documents its predecessor kept, and the folder of tables. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import packing, private_data, segment_join, toxicity
from eventide.llm.encoder import tokenizer_file
from eventide.llm.queries import BYTE_TOKENIZER, END_ID, NEAR_PERCENT, SEQUENCE_TOKENS, SHINGLE_WORDS, TOXIC_SCORE
from eventide.sources.tables import read_table
from eventide.workspace import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that a model trained on the labelled ones does not hold toxic."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic")
    model = toxicity.ToxicityModel(docs.select("doc_id", "text").join(labels, "doc_id"))
    return model.score(docs, docs.columns).where(F.col("score") < TOXIC_SCORE).select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of similar texts, that with the smallest doc_id. Rows count by themselves, also if their ids are equal."""
    path = f"{new_run_dir(spark, 'near-copies')}/rows"
    # Stored, so that each row has the same number whenever it is read. In a struct, its columns may have any names.
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")).write.parquet(path)
    rows = spark.read.parquet(path)
    texts = rows.select(F.col("row").alias("doc_id"), "document.text")
    groups = segment_join.group_similar(texts, NEAR_PERCENT, SHINGLE_WORDS).select(F.col("doc_id").alias("row"), "component_id")
    ids = rows.select("row", F.col("document.doc_id").alias("doc_id"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"]
    kept = groups.join(ids, "row").groupBy("component_id").agg(first.alias("row"))
    copies = groups.join(kept, "row", "left_anti").select("row")
    return rows.join(copies, "row", "left_anti").select("document.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the kind of each piece of personal data in its place."""
    return private_data.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each piece of each document in the training sequences."""
    pieces = packing.token_pieces(docs, tokenizer_file(BYTE_TOKENIZER), END_ID, SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_TOKENS, new_run_dir(spark, "packing"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next stage reads it."""
    folder, docs = new_run_dir(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
