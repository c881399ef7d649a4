"""A store of token ids with random access to every token, kept as directly addressable codes.

Documents are ordered by id, encoded, and written in blocks. A block splits its ids into levels of eight bits: the
first level holds the low bits of every id, each further level only the ids that need more. One continuation
bitmap per level tells which ids go on, and a directory of ranks tells where they go on, so a single token is
found by a few array reads without decoding its block. Blocks are rows of a Parquet folder, since every store that
Spark can reach can hold one; a second small table has the position of each shard's first token.

Rows: a null text is an empty document. Documents with equal ids are all kept, in the order of a hash of their
text; a null id sorts first. Other columns are ignored. An empty table gives an empty store.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.encoder import text_encoder

BLOCK_TOKENS = 65_536
BLOCK_DOCUMENTS = 4_096
RANK_BITS = 512
_BLOCK = (
    "shard int, start long, n_tokens long, doc_ids array<long>, lengths array<long>, "
    "levels array<struct<codes: binary, more: binary, ranks: binary>>"
)


def split_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of ``ids``: eight-bit codes, continuation bitmap and the count of set bits before each 512th."""
    levels, rest = [], np.asarray(ids, "<u4")
    while True:
        higher = rest >> 8
        goes_on = higher > 0
        more = np.packbits(goes_on, bitorder="little")
        padded = np.pad(more, (0, -len(more) % (RANK_BITS // 8)))
        each = np.bitwise_count(padded).reshape(-1, RANK_BITS // 8).sum(axis=1)
        ranks = np.concatenate([[0], np.cumsum(each)]).astype("<u4")
        levels.append({"codes": rest.astype("u1").tobytes(), "more": more.tobytes(), "ranks": ranks.tobytes()})
        if not goes_on.any():
            return levels
        rest = higher[goes_on]


def join_levels(levels) -> np.ndarray:
    """All ids of a block, the inverse of :func:`split_levels`."""
    ids = np.empty(0, "<u4")
    for level in reversed(levels):
        codes = np.frombuffer(level["codes"], "u1").astype("<u4")
        goes_on = np.unpackbits(np.frombuffer(level["more"], "u1"), count=len(codes), bitorder="little").astype(bool)
        codes[goes_on] |= ids << 8
        ids = codes
    return ids


def token_at(levels, position: int) -> int:
    """One id of a block, read through the bitmaps without decoding the block."""
    value = shift = 0
    for level in levels:
        value |= level["codes"][position] << shift
        byte, bit = divmod(position, 8)
        if not level["more"][byte] >> bit & 1:
            break
        group = position // RANK_BITS
        first = group * RANK_BITS // 8
        before = int.from_bytes(level["more"][first:byte] + bytes([level["more"][byte] & (1 << bit) - 1]), "little")
        position = int(np.frombuffer(level["ranks"], "<u4")[group]) + before.bit_count()
        shift += 8
    return value


def write_store(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every text of ``documents`` (doc_id, text), append ``end_id`` to each and write the store to ``path``."""

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, shard, start = text_encoder(tokenizer), TaskContext.get().partitionId(), 0
        doc_ids, parts, size = [], [], 0

        def block() -> pd.DataFrame:
            ids = np.concatenate(parts)
            row = [shard, start, len(ids), doc_ids, [len(p) for p in parts], split_levels(ids)]
            return pd.DataFrame([row], columns=["shard", "start", "n_tokens", "doc_ids", "lengths", "levels"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"], strict=True):
                parts.append(np.append(encoder.encode(text), np.uint32(end_id)))
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                size += len(parts[-1])
                if size >= BLOCK_TOKENS or len(parts) >= BLOCK_DOCUMENTS:
                    yield block()
                    start, size, doc_ids, parts = start + size, 0, [], []
        if parts:
            yield block()

    order = ["doc_id", "tie"]
    ordered = (
        documents.select(F.col("doc_id").cast("long"), "text")
        .withColumn("tie", F.xxhash64("text"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("doc_id", "text")
    )
    ordered.mapInPandas(blocks, _BLOCK).write.parquet(f"{path}/blocks")
    shards = documents.sparkSession.read.parquet(f"{path}/blocks").groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per written file
    shards.withColumn("shard_start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).write.parquet(f"{path}/shards")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: doc_id, start (tokens of all documents before it), n_tokens, and ids as binary.

    ``ids`` are little-endian unsigned 32-bit integers.
    """

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids, ends = join_levels(row.levels), np.cumsum(row.lengths)
                starts = ends - row.lengths
                yield pd.DataFrame({
                    "doc_id": pd.array(row.doc_ids, "Int64"),
                    "start": row.first + starts,
                    "n_tokens": row.lengths,
                    "ids": [ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)],
                })

    blocks = spark.read.schema(_BLOCK).parquet(f"{path}/blocks")
    shards = spark.read.parquet(f"{path}/shards").select("shard", "shard_start")
    return (
        blocks.join(shards, "shard")
        .select((F.col("shard_start") + F.col("start")).alias("first"), "doc_ids", "lengths", "levels")
        .mapInPandas(documents, "doc_id long, start long, n_tokens long, ids binary")
    )


def read_token(spark: SparkSession, path: str, position: int) -> int:
    """The id at a position of the whole store. Only the block that holds it is read from the files."""
    shards = spark.read.parquet(f"{path}/shards").where(F.col("shard_start") <= position)
    shard = shards.orderBy(F.desc("shard_start"), F.desc("n_tokens")).first()
    if position < 0 or shard is None or position >= shard["shard_start"] + shard["n_tokens"]:
        raise IndexError(f"no token at {position}")
    at = position - shard["shard_start"]
    block = (
        spark.read.schema(_BLOCK).parquet(f"{path}/blocks")
        .where((F.col("shard") == shard["shard"]) & (F.col("start") <= at) & (F.col("start") + F.col("n_tokens") > at))
        .first()
    )
    return token_at(block["levels"], at - block["start"])
