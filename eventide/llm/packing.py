"""Packs documents of tokens into as few fixed-size training sequences as possible, by the best-two-fit rule.

A sequence is filled greedily with the longest pieces that fit. Then its smallest piece is replaced by two unpacked
pieces when these fill the sequence more tightly. The rule only looks at lengths, and there are at most as many
lengths as a sequence has tokens. So the plan is made once over the counts of all lengths, equal sequences in one
step; its size and time depend on the sequence length and not on the number of documents. Every piece then finds
its place from its length and its rank among the pieces of that length.

Rows: a null text is an empty document and holds only the end token. Repeated rows and ids are packed as they come.
Other columns are ignored. An empty table gives no rows.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.encoder import text_encoder

_ROWS_PER_FRAME = 20_000


def token_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int, with_ids: bool = False) -> DataFrame:
    """Each document's tokens and ``end_id`` in pieces of at most ``capacity``; only a first piece may be shorter.

    Returns doc_id, piece, start, length, ids_crc32 and, if ``with_ids``, ids as little-endian unsigned 32-bit integers.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, rows = text_encoder(tokenizer), []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"], strict=True):
                ids = np.append(encoder.encode(text), np.uint32(end_id)).astype("<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    packed = ids[a:b].tobytes()
                    rows.append((None if pd.isna(doc_id) else int(doc_id), k, a, b - a, zlib.crc32(packed), *[packed] * with_ids))
                if len(rows) >= _ROWS_PER_FRAME:
                    yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})
                    rows = []
        if rows:
            yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(pieces, schema)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Where the pieces of each length go: (length, first rank, first sequence, offset in the sequence).

    The k-th piece of a length belongs to the last entry of that length whose first rank is at most k, and lies in
    the entry's first sequence plus the distance between the two ranks.
    """
    left, placed, plan, sequence = Counter({n: c for n, c in counts.items() if c}), Counter(), [], 0
    while left:
        chosen, gap = [], capacity
        free = Counter(left)
        lengths = sum(1 << n for n in free)

        def take(n: int) -> None:
            nonlocal lengths
            chosen.append(n)
            free[n] -= 1
            if not free[n]:
                lengths ^= 1 << n

        while fitting := lengths & (1 << gap + 1) - 1:
            take(n := fitting.bit_length() - 1)
            gap -= n
        if gap and len(chosen) > 1:
            smallest = chosen[-1]
            for total in range(smallest + gap, smallest, -1):
                if pair := _pair(lengths, free, total):
                    chosen.pop()
                    take(pair[0])
                    take(pair[1])
                    break
        uses = Counter(chosen)
        times = min(left[n] // k for n, k in uses.items())
        offset = 0
        for n in chosen:
            plan.append((n, placed[n], sequence, offset))
            placed[n] += times
            left[n] -= times
            offset += n
        left = +left
        sequence += times
    return sorted(plan)


def _pair(lengths: int, free: Counter, total: int) -> tuple[int, int] | None:
    """Two free lengths of this sum, the first as near to half of it as there is."""
    for n in range((total + 1) // 2, total):
        if lengths >> n & 1 and lengths >> total - n & 1 and (2 * n != total or free[n] > 1):
            return n, total - n
    return None


def pack(pieces: DataFrame, capacity: int, folder: str) -> DataFrame:
    """``pieces`` with the columns sequence_id and offset; each sequence is filled from 0 without gaps.

    ``pieces`` needs a column length between 1 and ``capacity``. Numbered pieces are written to ``folder``, because every
    piece must keep its rank while lengths are counted and places given out. They are written before they are numbered, too:
    else each core runs two Python processes at a time, one that makes pieces and one that numbers them.
    """

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, "int64")
        for batch in batches:
            nth = batch.groupby("length").cumcount() + seen[batch["length"]]
            np.add.at(seen, batch["length"], 1)
            yield batch.assign(task=task, nth=nth)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    spark = pieces.sparkSession
    pieces.write.parquet(f"{folder}/pieces")
    stored = spark.read.parquet(f"{folder}/pieces")
    stored.mapInPandas(number, f"{schema}, task int, nth long").write.parquet(f"{folder}/numbered")
    numbered = spark.read.parquet(f"{folder}/numbered")
    tasks = numbered.groupBy("length", "task").agg(F.count("*").alias("pieces"))
    counts = {r["length"]: r["pieces"] for r in tasks.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    plan = np.array(plan_sequences(counts, capacity), "int64").reshape(-1, 4)
    firsts = plan[:, 0] << 48 | plan[:, 1]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rank = batch["before"].to_numpy() + batch["nth"].to_numpy()
            entry = plan[np.searchsorted(firsts, batch["length"].to_numpy() << 48 | rank, "right") - 1]
            yield batch.drop(columns=["before", "nth"]).assign(sequence_id=entry[:, 2] + rank - entry[:, 1], offset=entry[:, 3])

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranked = tasks.select("length", "task", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    return (
        numbered.join(ranked, ["length", "task"])
        .select(*pieces.columns, "before", "nth")
        .mapInPandas(place, f"{schema}, sequence_id long, offset long")
    )
