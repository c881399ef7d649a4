"""One query per operator over the tables ``documents``, ``labels``, ``embeddings`` and ``pages`` of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import (
    bit_sliced,
    grid_join,
    html_text,
    packing,
    private_data,
    repeated_passages,
    segment_join,
    token_alignment,
    token_store,
    toxicity,
    trie_tokenizer,
    web_archive,
    whitening,
)
from eventide.llm.encoder import tokenizer_file
from eventide.sources.tables import read_table
from eventide.workspace import new_run_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_TOKENS = 1024
TOXIC_SCORE = 0.3
NEAR_PERCENT = 80
SHINGLE_WORDS = 5
PASSAGE_WORDS = 13
WHITENED_COMPONENTS = 8


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Position, length and checksum of each document's tokens, read back from a new token store."""
    path = new_run_dir(spark, "token-store")
    token_store.write_store(read_table(spark, folder, "documents"), path, tokenizer_file(BYTE_TOKENIZER), END_ID)
    return token_store.read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def held_out() -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of each document, by a model trained on the labelled documents that are not held out."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic").where(~held_out())
    model = toxicity.ToxicityModel(documents.select("doc_id", "text").join(labels, "doc_id"))
    scored = model.score(documents, ["doc_id"]).select("document.doc_id", "score")
    predicted = (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The number of shingles of each document and the group of similar documents it belongs to."""
    return segment_join.group_similar(read_table(spark, folder, "documents"), NEAR_PERCENT, SHINGLE_WORDS)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequence and place in it of each piece of each document."""
    documents = read_table(spark, folder, "documents")
    pieces = packing.token_pieces(documents, tokenizer_file(BYTE_TOKENIZER), END_ID, SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_TOKENS, new_run_dir(spark, "packing"))


def word_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's ids under the word vocabulary and of the text they decode to."""
    encoded = trie_tokenizer.encode_documents(read_table(spark, folder, "documents"), tokenizer_file(WORD_TOKENIZER))
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def best_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best vectors for every twentieth vector by integer inner product."""
    vectors = read_table(spark, folder, "embeddings")
    return bit_sliced.search(vectors, vectors.where("vec_id % 20 = 0"), k=20, scale=64.0)


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of each web page and its length."""
    return html_text.extract_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the personal data in each document."""
    found = private_data.find_spans(read_table(spark, folder, "documents"))
    fixed = F.filter("spans", lambda s: s["fixed"])

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(fixed, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in private_data.KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(joined(fixed), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of the vectors whose cosine is at least 0.95."""
    return grid_join.near_vectors(read_table(spark, folder, "embeddings"), least=0.95)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What a new web archive and its index hold of each page."""
    path = new_run_dir(spark, "archive")
    web_archive.write_archive(read_table(spark, folder, "pages"), f"{path}/warc", "2026-01-01T00:00:00Z")
    web_archive.write_index(spark, f"{path}/warc", f"{path}/index")
    captures = web_archive.read_index(spark, f"{path}/index")
    return captures.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat a passage of an earlier one, and a digest of the others."""
    kept = repeated_passages.remove_repeats(read_table(spark, folder, "documents"), PASSAGE_WORDS)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first whitened components of each vector, one row for each, with the share of the variance that they explain."""
    model = whitening.Whitening(read_table(spark, folder, "embeddings"))
    explained = F.array(*[F.lit(float(v / model.total)) for v in model.variances[:WHITENED_COMPONENTS]]).cast("array<double>")
    rows = model.transform(WHITENED_COMPONENTS).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, "at").alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of each document under two vocabularies line up, and how usual their links are in the corpus."""
    files = tokenizer_file(BYTE_TOKENIZER), tokenizer_file(PIECE_TOKENIZER)
    aligned = token_alignment.align_documents(read_table(spark, folder, "documents"), *files, f"{new_run_dir(spark, 'alignment')}/chunks")
    return aligned.withColumnRenamed("groups", "groups_sha256")
