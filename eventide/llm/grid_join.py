"""Finds all vectors within a cosine of each other by an epsilon grid order join.

Vectors are scaled to length one, so a cosine is a distance, and turned to their principal axes. They are sorted by
their cells in a grid of the join distance on the leading axes. Stretches of this order lie in small boxes: two
stretches whose boxes are further apart than the distance are skipped at once, others are halved and joined
recursively, and short ones are compared exactly. Equal vectors are joined as one.

The order is cut into blocks of about equal size, however many partitions sorted it. A directory with the box of each
block gives the pairs of blocks to join. A pair reports how many links each vector has and which group it belongs to within the pair, but
never the links themselves, so a large group of near copies stays as many rows as it has vectors.

Rows: vectors that are null, zero, or have null or non-finite components link with nothing, as do vectors of different
lengths with each other. Ids are never null; rows with a repeated id count as one vector each under that id. Other
columns are ignored.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.workspace import new_run_dir

BLOCK_ROWS = 4_096
LEAF_ROWS = 512
GRID_AXES = 8
AXES_SAMPLE = 20_000
#: Rounding in the turned coordinates must not part vectors that are just near enough.
SLACK = 1e-9


def _box_gap(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """The squared distance between two boxes, each given by its lowest and highest corner."""
    apart = np.maximum(0, np.maximum(a[0] - b[1], b[0] - a[1]))
    return float(apart @ apart)


def near_intervals(a: np.ndarray, b: np.ndarray, reach: float, first_a: int = 0, first_b: int = 0) -> Iterator[tuple[slice, slice]]:
    """Pairs of short stretches of two sorted sequences that may hold vectors within the squared distance ``reach``."""
    if _box_gap((a.min(axis=0), a.max(axis=0)), (b.min(axis=0), b.max(axis=0))) > reach:
        return
    if len(a) <= LEAF_ROWS and len(b) <= LEAF_ROWS:
        yield slice(first_a, first_a + len(a)), slice(first_b, first_b + len(b))
        return
    half_a, half_b = (len(x) // 2 if len(x) > LEAF_ROWS else 0 for x in (a, b))
    for part_a, at_a in ((a[:half_a], first_a), (a[half_a:], first_a + half_a)):
        for part_b, at_b in ((b[:half_b], first_b), (b[half_b:], first_b + half_b)):
            if len(part_a) and len(part_b):
                yield from near_intervals(part_a, part_b, reach, at_a, at_b)


def _labels(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest position reachable from each of ``n`` positions over the given links."""
    label = np.arange(n)
    while len(left):
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, label[left], low)
        np.minimum.at(new, label[right], low)
        new = new[new]
        new = new[new]
        open_links = new[left] != new[right]
        if (new == label).all() and not open_links.any():
            break
        label, left, right = new, left[open_links], right[open_links]
    while (label != label[label]).any():
        label = label[label]
    return label


def join_blocks(a: Block, b: Block | None, axes: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector, and its group, within block ``a`` or between ``a`` and ``b``, whose rows follow those of a."""
    other, shift = (a, 0) if b is None else (b, len(a.ids))
    copies = a.copies if b is None else np.concatenate([a.copies, b.copies])
    counts, left, right = np.zeros(len(copies)), [], []
    for i, j in near_intervals(a.vectors @ axes, other.vectors @ axes, 2 - 2 * least + SLACK):
        if b is None and j.start < i.start:
            continue
        near = a.vectors[i] @ other.vectors[j].T >= least
        x, y = np.nonzero(np.triu(near, 1) if b is None and i == j else near)
        if len(x):
            group = _labels(sum(near.shape), x, y + len(near))
            at = np.concatenate([np.arange(i.start, i.stop), np.arange(j.start, j.stop) + shift])
            x, y = x + i.start, y + j.start + shift
            counts += np.bincount(x, copies[y], len(copies)) + np.bincount(y, copies[x], len(copies))
            linked = np.flatnonzero(group != np.arange(len(group)))
            left.append(at[group[linked]])
            right.append(at[linked])
    if not left:
        return counts, np.arange(len(copies))
    return counts, _labels(len(copies), np.concatenate(left), np.concatenate(right))


class Block:
    """A stretch of the grid order: ids, unit vectors, and how many equal vectors each stands for."""

    def __init__(self, ids: bytes, copies: bytes, vectors: bytes, dim: int, kind: str):
        self.ids, self.copies = np.frombuffer(ids, "<i8"), np.frombuffer(copies, "<i8")
        found = np.frombuffer(vectors, kind).reshape(-1, dim).astype("float64")
        self.vectors = found / np.linalg.norm(found / (top := np.abs(found).max(axis=1, keepdims=True)), axis=1, keepdims=True) / top


def _principal_axes(distinct: DataFrame) -> dict[int, np.ndarray]:
    """Per vector length the principal axes of at most ``AXES_SAMPLE`` vectors; they only steer what is skipped."""
    sample = distinct.orderBy(F.xxhash64("vec_id"), "vec_id").limit(AXES_SAMPLE).select("embedding").toPandas()["embedding"]
    axes = {}
    for dim, found in sample.groupby(sample.map(len)):
        unit = np.stack(list(found)).astype("float64")
        unit /= np.abs(unit).max(axis=1, keepdims=True)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        axes[dim] = np.linalg.eigh(unit.T @ unit)[1][:, ::-1]
    return axes


def _gather_pieces(pieces: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Blocks of about ``BLOCK_ROWS`` vectors from neighbouring pieces of the order: their boxes, and the block of each piece."""
    pieces = pieces.sort_values(["dim", "piece"], ignore_index=True)
    before = pieces.groupby("dim")["n"].cumsum() - pieces["n"]
    pieces["block"] = pieces.groupby(["dim", before // BLOCK_ROWS]).ngroup()
    boxes = [
        (block, rows["dim"].iloc[0], np.min(list(rows["low"]), axis=0), np.max(list(rows["high"]), axis=0))
        for block, rows in pieces.groupby("block")
    ]
    return pd.DataFrame(boxes, columns=["block", "dim", "low", "high"]), pieces[["piece", "block"]]


def near_vectors(vectors: DataFrame, least: float) -> DataFrame:
    """Link all ``vectors`` (vec_id, embedding) whose cosine is at least ``least``, above 0, and group them.

    Returns per vector vec_id, n_links (other vectors linked directly), component_id (the smallest vec_id that links
    reach, itself included) and kept (whether it is that vector).
    """
    spark, folder = vectors.sparkSession, new_run_dir(vectors.sparkSession, "near-vectors")
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding")
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("embedding").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    equal = vectors.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    equal.write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    axes, reach = _principal_axes(distinct), 2 - 2 * least + SLACK
    kind = "<f4" if dict(vectors.dtypes)["embedding"] == "array<float>" else "<f8"

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for vector in batch["embedding"]:
                unit = vector / np.abs(vector).max()
                turned = unit @ axes[len(vector)][:, :GRID_AXES] if len(vector) in axes else unit[:GRID_AXES]
                found.append(np.floor(turned / np.linalg.norm(unit) / reach**0.5).astype("int32"))
            yield batch.assign(dim=batch["embedding"].map(len), cell=found)

    def pieces_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers = itertools.count(TaskContext.get().partitionId() << 32)  # in grid order over all tasks
        for batch in batches:
            for dim, rows in batch.groupby("dim"):
                for k in range(0, len(rows), BLOCK_ROWS):
                    part = rows.iloc[k : k + BLOCK_ROWS]
                    packed = [part[c].to_numpy("<i8").tobytes() for c in ("vec_id", "copies")]
                    packed.append(np.stack(list(part["embedding"])).astype(kind).tobytes())
                    turned = Block(*packed, dim, kind).vectors @ axes.get(dim, np.eye(dim))
                    row = [next(numbers), dim, len(part), *packed, turned.min(axis=0), turned.max(axis=0)]
                    yield pd.DataFrame([row], columns=["piece", "dim", "n", "ids", "copies", "vectors", "low", "high"])

    content = "ids binary, copies binary, vectors binary"
    stretches = max(1, math.ceil(distinct.count() / BLOCK_ROWS))
    (
        distinct.mapInPandas(cells, f"embedding {vectors.schema['embedding'].dataType.simpleString()}, vec_id long, copies long, dim int, cell array<int>")
        .repartitionByRange(stretches, "dim", "cell", "vec_id").sortWithinPartitions("dim", "cell", "vec_id")
        .mapInPandas(pieces_of, f"piece long, dim int, n int, {content}, low array<double>, high array<double>")
        .write.parquet(f"{folder}/pieces")
    )
    pieces = spark.read.parquet(f"{folder}/pieces")
    directory, blocks_of = _gather_pieces(pieces.select("piece", "dim", "n", "low", "high").toPandas())
    one_block = F.array_sort(F.collect_list(F.struct("piece", "ids", "copies", "vectors")))
    (
        pieces.join(F.broadcast(spark.createDataFrame(blocks_of, "piece long, block long")), "piece").groupBy("block", "dim").agg(one_block.alias("parts"))
        .select("block", "dim", *(F.expr(f"aggregate(parts.{c}, X'', (a, b) -> concat(a, b))").alias(c) for c in ("ids", "copies", "vectors")))
        .write.parquet(f"{folder}/blocks")
    )
    stored = spark.read.parquet(f"{folder}/blocks")

    def partners(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                later = directory[(directory["dim"] == row.dim) & (directory["block"] >= row.block)]
                own = later.iloc[0]
                gaps = [_box_gap((own["low"], own["high"]), box) for box in zip(later["low"], later["high"], strict=True)]
                yield pd.DataFrame({"block": row.block, "other": later["block"][np.array(gaps) <= reach]})

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                a = Block(row.ids, row.copies, row.vectors, row.dim, kind)
                b = None if row.block == row.other else Block(row.ids_b, row.copies_b, row.vectors_b, row.dim, kind)
                counts, group = join_blocks(a, b, axes.get(row.dim, np.eye(row.dim)), least)
                ids = a.ids if b is None else np.concatenate([a.ids, b.ids])
                linked = np.flatnonzero(counts)
                yield pd.DataFrame({"a": ids[linked], "b": ids[group[linked]], "n": counts[linked].astype("int64")})

    pairs = stored.select("block", "dim").mapInPandas(partners, "block long, other long")
    content = ["ids", "copies", "vectors"]
    second = stored.select(F.col("block").alias("other"), *(F.col(c).alias(f"{c}_b") for c in content))
    tiles = pairs.join(stored.select("block", "dim", *content), "block").join(second, "other")
    tiles.mapInPandas(links, "a long, b long, n long").write.parquet(f"{folder}/links")
    found = spark.read.parquet(f"{folder}/links")
    counts = found.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n"))
    components = connected_components(found).withColumnRenamed("node", "first")
    copied = distinct.where("copies > 1").select("embedding", F.col("vec_id").alias("first"), "copies")
    return (
        vectors.join(copied, "embedding", "left").select("vec_id", F.coalesce("first", "vec_id").alias("first"), "copies")
        .join(counts, "first", "left").join(components, "first", "left")
        .select(
            "vec_id",
            (F.coalesce("n", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
            F.coalesce("component", "first").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
