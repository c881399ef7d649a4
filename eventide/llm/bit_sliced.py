"""Exact top-k search by inner product over bit-sliced vectors.

Vectors are quantised to integers. A block of candidates stores each component as bit slices, one bitmap per binary
digit with one bit per candidate. The scores of all candidates for a query are then a sum of slices: a component's
slices are added once for each set bit of the query's component, shifted by its place, with carry-save bitmap
arithmetic. The best rows are read from the sum, from its most significant slice downward; rows that tie at the
boundary are all taken and resolved by their exact score and id.

Queries are compared with all candidates in tiles, a block of candidates by a batch of queries. Each tile returns its
best k rows per query, and these are merged.

Rows: vectors that are null or have null or non-finite components take no part; neither do vectors of another
length than the query. Equal vectors are all ranked, by id. Repeated ids are separate rows, each query row with a ranking of
its own, and null ids are left out.
Scores must fit 64-bit integers, and so must the difference of two components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 65_536
BATCH_QUERIES = 64


def slices_of(values: np.ndarray) -> list[np.ndarray]:
    """Bit slices of a column of whole numbers from 0, the lowest digit first."""
    return [np.packbits(values >> b & 1, bitorder="little").view("<u8") for b in range(int(values.max()).bit_length())]


def add_slices(columns: list[list[np.ndarray]]) -> list[np.ndarray]:
    """The sum of bitmaps, ``columns[b]`` being those of the binary digit ``b``, as one bitmap per digit."""
    total, carries = [], []
    for b in range(10_000):
        terms = carries + (columns[b] if b < len(columns) else [])
        carries = []
        if not terms and b >= len(columns):
            return total
        while len(terms) > 2:
            x, y, z = terms.pop(), terms.pop(), terms.pop()
            either = x ^ y
            carries.append(x & y | either & z)
            terms.append(either ^ z)
        if len(terms) == 2:
            x, y = terms
            carries.append(x & y)
            terms = [x ^ y]
        total.append(terms[0] if terms else None)
    raise OverflowError("too many digits")


def top_rows(total: list[np.ndarray], rows: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` largest sums among the bitmap ``rows``, and of all others that tie with the last."""
    sure, open_rows = np.zeros_like(rows), rows
    for digit in reversed(total):
        if digit is None:
            continue
        ones = open_rows & digit
        count = int(np.bitwise_count(sure | ones).sum())
        if count > k:
            open_rows = ones
        else:
            sure |= ones
            open_rows = open_rows & ~digit
            if count == k:
                open_rows = np.zeros_like(rows)
                break
    return np.flatnonzero(np.unpackbits((sure | open_rows).view("u1"), bitorder="little"))


class SlicedBlock:
    """The slices of a block of quantised vectors, and of their complements for negative factors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype("int64")
        rows = -(-len(vectors) // 64) * 64
        padded = np.zeros((vectors.shape[1], rows), "int64")
        padded[:, : len(vectors)] = (self.vectors - self.vectors.min(axis=0)).T
        self._slices = [slices_of(c) if c.any() else [] for c in padded]
        self._complements = [[~s for s in column] for column in self._slices]
        self._all = np.packbits(np.arange(rows) < len(vectors), bitorder="little").view("<u8")

    def best(self, query: np.ndarray, k: int) -> np.ndarray:
        """Positions of the ``k`` best rows for a query and of those that tie with the last."""
        columns: list[list[np.ndarray]] = []
        for factor, straight, complement in zip(query.tolist(), self._slices, self._complements, strict=True):
            # A negative factor times a value is its size times the complement, less a constant.
            slices, size, place = straight if factor >= 0 else complement, abs(factor), 0
            while size:
                if size & 1:
                    columns += [[] for _ in range(place + len(slices) - len(columns))]
                    for b, s in enumerate(slices, place):
                        columns[b].append(s)
                size, place = size >> 1, place + 1
        return top_rows(add_slices(columns), self._all, k)


def quantise(vector: Column, scale: float) -> Column:
    """``floor(scale * x)`` of each component, or null for a vector that takes no part."""
    usable = vector.isNotNull() & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double"))))


def _packed(vectors: list[np.ndarray]) -> bytes:
    """Vectors of one dimension in four bytes a component, or in eight if one is too large."""
    whole = np.array(vectors, "<i8")
    narrow = whole.astype("<i4")
    return (narrow if np.array_equal(narrow, whole) else whole).tobytes()


def _unpacked(content: bytes, rows: int, dim: int) -> np.ndarray:
    return np.frombuffer(content, f"<i{len(content) // (rows * dim)}").reshape(rows, dim)


def _dealt(column: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(parts)).cast("int")


def _each(parts: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))


def search(vectors: DataFrame, queries: DataFrame, k: int, scale: float) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest integer inner products for each row of ``queries``.

    Both have vec_id and embedding. A query's own id is no candidate. Returns query_id, rank from 1, vec_id and
    score; equal scores are ranked by vec_id.
    """

    def packed(source: DataFrame, size: int, name: str, *numbers: Column) -> DataFrame:
        """Rows of up to ``size`` vectors of one dimension as two binary columns: ids, each with its ``numbers``, and vectors."""

        def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            held: dict[int, list] = {}

            def block(dim: int) -> pd.DataFrame:
                ids, found = zip(*held.pop(dim), strict=True)
                return pd.DataFrame({"dim": [dim], f"{name}_ids": [np.array(ids, "<i8").tobytes()], name: [_packed(found)]})

            for batch in batches:
                for *key, vector in zip(*(batch[c] for c in batch), strict=True):
                    held.setdefault(dim := len(vector), []).append((key, vector))
                    if len(held[dim]) >= size:
                        yield block(dim)
            for dim in list(held):
                yield block(dim)

        rows = source.select(F.col("vec_id").cast("long"), *numbers, quantise(F.col("embedding"), scale).alias("v"))
        rows = rows.where("vec_id is not null and size(v) > 0")
        return rows.mapInPandas(pack, f"dim int, {name}_ids binary, {name} binary")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = block = ids = None
        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.rows_ids != last:
                    last, ids = row.rows_ids, np.frombuffer(row.rows_ids, "<i8")
                    block = SlicedBlock(_unpacked(row.rows, len(ids), row.dim))
                query_ids = np.frombuffer(row.asked_ids, "<i8").reshape(-1, 2)
                for (query_id, number), query in zip(query_ids, _unpacked(row.asked, len(query_ids), row.dim), strict=True):
                    query = query.astype("int64")
                    found = block.best(query, k + int((ids == query_id).sum()))  # more, for the rows with the query's own id
                    found = found[ids[found] != query_id]
                    scores = block.vectors[found] @ query
                    best = np.lexsort((ids[found], -scores))[:k]
                    yield pd.DataFrame({"number": number, "query_id": query_id, "vec_id": ids[found[best]], "score": scores[best]})

    # Every query batch meets every block. Both are dealt to a grid of tasks, each copied along one side of it.
    full = max(1, math.ceil(vectors.count() / BLOCK_ROWS))
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    height = min(full, math.isqrt(tasks))
    width = math.ceil(tasks / height)
    blocks = packed(vectors.select("vec_id", "embedding").repartition(full), BLOCK_ROWS, "rows")
    blocks = blocks.withColumn("row", _dealt("rows_ids", height)).withColumn("column", _each(width))
    asked = packed(queries, BATCH_QUERIES, "asked", F.monotonically_increasing_id().alias("number"))
    asked = asked.withColumn("column", _dealt("asked_ids", width)).withColumn("row", _each(height))
    tiles = blocks.join(asked, ["row", "column", "dim"]).drop("row", "column")
    order = Window.partitionBy("number").orderBy(F.desc("score"), "vec_id")
    found = tiles.mapInPandas(compare, "number long, query_id long, vec_id long, score long")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
