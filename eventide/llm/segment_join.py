"""Groups documents whose word shingles overlap, by an exact set similarity join on universe partitions.

Two sets with a Jaccard similarity of at least t differ in at most (1 - t) / (1 + t) of their joint size. If shingles
are dealt by hash to more segments than that difference, then some segment holds the same shingles of both sets. Sets
are therefore indexed by the contents of their segments. The number of segments depends on the size band of the sets,
and a set is indexed for its own band and, if it is near enough, for the next. Small sets are one segment that may
differ by one shingle and are indexed with their one-deletion neighbourhoods.

There are more segments than needed, so some may go unused. That pays for the costly ones: a segment whose contents many
sets share, as those of common passages, is skipped for every set that has enough other segments. First one leader of each
group is compared with all its members, so a large group of near copies takes one comparison for each copy. The leader is the
member that shares most with others: copies that differ a lot from each other are still similar to the most typical one. Then every
set is compared within its small groups. Sets that consist mostly of common passages are left: they are indexed by their
rarest shingles instead, of which any partner must hold one. Sets that are connected already are not compared again.
Whole sets are fetched only for pairs whose parities, a few bytes each, allow that they are similar. All comparisons are
exact, over whole sets of 64-bit shingle hashes.

Rows: a null or empty text has no shingles and is linked with nothing. A text with fewer words than a shingle is one
shingle. Documents with equal sets are one set in the join. Repeated rows are equal sets. A document without an id gets its
number of shingles and no group, and is linked with nothing. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.bitmaps import with_likely
from eventide.llm.components import connected_components
from eventide.llm.word_hashes import WordHasher, mix, windows
from eventide.workspace import new_run_dir

#: Sets of up to this size are joined by deletion neighbourhoods.
SMALL_SET = 8
#: Each size band ends at this factor of its start.
BAND_RATIO = 1.5
#: Groups of more sets than this are used only by sets that lack other segments.
LARGE_GROUP = 32
#: Index entries that a task gathers before it hands them on.
FLUSH_ENTRIES = 250_000
#: Sets that a task holds at a time besides the batch they came in.
SLICE_ROWS = 500
#: Counters of a byte for how common shingles are. Shingles that share one seem more common, which costs time but changes no result.
COUNTERS = 1 << 22
#: Numbers of 64 bits that hold the parities of a set.
PARITY_NUMBERS = 8


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def _hashes(column: pa.Array) -> Iterator[np.ndarray]:
    """The shingle hashes of each set in a column of lists or packed bytes, read where they are."""
    if pa.types.is_list(column.type):
        return (x.values.to_numpy().view("u8") for x in column)
    return (np.frombuffer(x.as_buffer(), "u8") for x in column)


class Shingler:
    """Shingle hashes of texts. Words are runs without ASCII white space; A to Z count as lower case."""

    def __init__(self, words: int):
        self._words, self._hasher = words, WordHasher()

    def shingles(self, text: str | None) -> np.ndarray:
        """The sorted distinct shingle hashes of a text."""
        words = self._hasher.words((text or "").encode("utf-8", "surrogatepass").lower())
        return np.unique(windows(words, min(self._words, len(words)))) if len(words) else np.empty(0, "uint64")


class Partition:
    """How sets of each size are cut into segments, for a least similarity in percent."""

    def __init__(self, percent: int):
        self._percent, self._starts = percent, [1, SMALL_SET + 1]

    def difference(self, size: int) -> int:
        """By how many shingles a set of this size and one that is not larger may differ."""
        return (100 - self._percent) * 2 * size // (100 + self._percent)

    def band(self, size: int) -> int:
        """The size band, 0 for small sets. A band reaches far enough that partners are at most one band apart."""
        while self._starts[-1] <= size:
            self._starts.append(-(-max(100, int(BAND_RATIO * self._percent)) * self._starts[-1] // self._percent))
        return int(np.searchsorted(self._starts, size, "right")) - 1

    def segments(self, band: int) -> int:
        """Segments of a band: more than its sets can differ in, and some to spare for empty and costly ones."""
        self.band(self._starts[-1] if len(self._starts) <= band + 1 else 1)
        needed = self.difference(self._starts[band + 1] - 1) + 1
        return needed + max(needed // 6, 24 - needed // 4) + 4

    def index(self, shingles: np.ndarray) -> tuple[np.ndarray, int]:
        """The index entries of a set, and how many of them its own band can lose without losing a partner."""
        size, own = len(shingles), self.band(len(shingles))
        if not own:
            whole = shingles.sum(dtype="uint64")
            entries, spare = [mix(np.append(whole - shingles, whole))], 0
        else:
            entries = [self._contents(shingles, own)]
            spare = len(entries[0]) - self.difference(size) - 1
        if 100 * size >= self._percent * self._starts[own + 1]:
            entries.append(self._contents(shingles, own + 1))
        return np.concatenate(entries), spare

    def _contents(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """One hash for the contents of each segment that is not empty."""
        segment = mix(shingles + np.uint64(band)) % np.uint64(self.segments(band))
        order = np.argsort(segment, kind="stable")
        segment, shingles = segment[order], shingles[order]
        first = np.flatnonzero(np.concatenate([[True], segment[1:] != segment[:-1]]))
        return mix(np.add.reduceat(mix(shingles), first) + segment[first] * np.uint64(64) + np.uint64(band))


def _set_key(shingles: np.ndarray) -> int:
    return int(mix(mix(shingles ^ np.uint64(77)).sum(dtype="uint64", keepdims=True)).view("int64")[0])


_FOUND = ("doc_id", "size", "key", "spare", "group", "members", "entries")


def _index(documents: DataFrame, percent: int, words: int, parts: int) -> DataFrame:
    """Two kinds of rows, from one pass over the texts.

    Per document: doc_id, size and key of its set, and the index entries it can spare. Per set that shares entries:
    group, key, members of the group, and the number of entries with just these members. Entries travel packed: each
    task deals them by hash to ``parts`` buckets, 12 bytes for an entry, and those of equal sets once.
    """
    packed = np.dtype([("entry", "<u4"), ("key", "<i8")])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, partition = Shingler(words), Partition(percent)
        entries, keys, size, outlines = [], {}, 0, []

        def buckets() -> pa.RecordBatch:
            found = np.concatenate([*entries, np.empty(0, "uint64")])
            part = ((found >> np.uint64(32)) % np.uint64(parts)).astype("u2" if parts < 1 << 16 else "u4")
            order = np.argsort(part, kind="stable")
            rows = np.empty(len(found), packed)
            rows["entry"] = found[order]
            rows["key"] = np.repeat(np.array(list(keys), "int64"), list(map(len, entries)))[order]
            cuts = np.searchsorted(part[order], np.arange(parts + 1))
            outline = np.array(outlines, "int64").reshape(-1, 4)
            return pa.RecordBatch.from_pydict({
                "part": pa.array(range(parts), pa.int32()),
                "entries": [rows[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)],
                "outlines": [outline[k::parts].tobytes() for k in range(parts)],
            })

        for batch in batches:
            # One text at a time leaves Arrow's memory; a batch of them takes as much again.
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                found = shingler.shingles(text.as_py())
                key, spare = 0, 0
                if len(found):
                    key = _set_key(found)
                    if key not in keys:
                        index, spare = partition.index(found)
                        keys[key] = spare
                        entries.append(index)
                        size += len(index)
                    spare = keys[key]
                outlines.append((doc_id, len(found), key, spare))
                if size >= FLUSH_ENTRIES:
                    yield buckets()
                    entries, keys, size, outlines = [], {}, 0, []
        if outlines:
            yield buckets()

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        outline = np.frombuffer(b"".join(rows["outlines"]), "i8").reshape(-1, 4)
        documents = pd.DataFrame(outline, columns=_FOUND[:4])
        found = np.frombuffer(b"".join(rows["entries"]), packed)
        order = np.argsort(found["entry"])
        entry = found["entry"][order]
        equal = np.concatenate([[False], entry[1:] == entry[:-1], [False]])
        order = order[(equal[1:] | equal[:-1])[: len(entry)]]
        # What is left shares an entry with another row; equal sets of different tasks count once.
        entry, key = found["entry"][order], found["key"][order]
        order = np.lexsort((key, entry))
        entry, key = entry[order], key[order]
        new = np.concatenate([[True], (entry[1:] != entry[:-1]) | (key[1:] != key[:-1])])[: len(entry)]
        entry, key = entry[new], key[new].view("uint64")
        first = np.flatnonzero(np.concatenate([[True], entry[1:] != entry[:-1]])[: len(entry)])
        members = np.diff(np.append(first, len(entry)))
        first, members = first[members > 1], members[members > 1]
        sums = np.concatenate([np.zeros(1, "uint64"), np.cumsum(mix(key))])
        group, at, times = np.unique(mix(sums[first + members] - sums[first]), return_index=True, return_counts=True)
        first, members = first[at], members[at]
        rows_at = np.repeat(first - np.cumsum(members) + members, members) + np.arange(members.sum())
        shared = pd.DataFrame({
            "group": np.repeat(group.view("int64"), members), "key": key[rows_at].view("int64"),
            "members": np.repeat(members, members), "entries": np.repeat(times, members),
        })
        return pd.concat([documents.astype("Int64"), shared.astype("Int64")], ignore_index=True).reindex(columns=_FOUND)

    dealt = documents.select("doc_id", "text").mapInArrow(deal, "part int, entries binary, outlines binary")
    return dealt.groupBy("part").applyInPandas(gather, ", ".join(f"`{c}` long" for c in _FOUND))


def parities(shingles: np.ndarray) -> np.ndarray:
    """For each of some hundred classes of shingles, whether the set has an odd number of them.

    Two sets differ in at least as many shingles as they do in parities.
    """
    counts = np.bincount((mix(shingles) % np.uint64(64 * PARITY_NUMBERS)).astype("i8"), minlength=64 * PARITY_NUMBERS)
    return np.packbits((counts & 1).astype("u1")).view("i8")


def _may_link(percent: int) -> Column:
    """Whether sizes and parities (parity, size and parity_a, size_a) allow the least similarity."""
    differ = sum(F.bit_count(F.col("parity")[k].bitwiseXOR(F.col("parity_a")[k])) for k in range(PARITY_NUMBERS))
    near = F.least("size", "size_a") * 100 >= percent * F.greatest("size", "size_a")
    return near & (differ * (100 + percent) <= (100 - percent) * (F.col("size") + F.col("size_a")))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int, path: str) -> DataFrame:
    """The ``pairs`` (a, b) of keys whose ``sets`` are similar enough; keeps those to compare under ``path``."""
    short = sets.select(F.col("key").alias("a"), "size", "parity"), sets.select(F.col("key").alias("b"), F.col("size").alias("size_a"), F.col("parity").alias("parity_a"))
    pairs = _store(sets.sparkSession, pairs.join(short[0], "a").join(short[1], "b").where(_may_link(percent)).select("a", "b"), path)
    ends = pairs.select(F.col("a").alias("key")).union(pairs.select("b"))
    sets = with_likely(sets, ends, ["key"]).where("likely")

    first, second = (sets.select(F.col("key").alias(k), F.col("shingles").alias(s)) for k, s in (("a", "x"), ("b", "y")))
    # Spark compares the sets row by row; batches of whole sets for Python would take far more memory than the sets of a pair.
    common, both = F.size(F.array_intersect("x", "y")), F.size("x") + F.size("y")
    return pairs.join(first, "a").join(second, "b").where(100 * common >= percent * (both - common)).select("a", "b")


def _shingled(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns texts (key, text) into sets (key, size, parity, shingles), a few at a time, since a set takes more memory than its text."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for batch in _slices(batches):
            found = [shingler.shingles(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_pydict({
                "key": batch["key"], "size": pa.array(map(len, found), pa.int64()),
                "parity": pa.array(map(parities, found), pa.list_(pa.int64())),
                "shingles": pa.array([x.view("i8") for x in found], pa.list_(pa.int64())),
            })

    return shingles


def _store(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.parquet(path)


def _with_components(rows: DataFrame, components: DataFrame | None) -> DataFrame:
    """``rows`` with the component of their key, which is the key itself if nothing links it."""
    if components is None:
        return rows.withColumn("component", F.col("key"))
    labels = components.select(F.col("node").alias("key"), F.col("component").alias("linked"))
    return rows.join(labels, "key", "left").withColumn("component", F.coalesce("linked", "key")).drop("linked")


def _how_common(sets: DataFrame) -> np.ndarray:
    """In how many ``sets`` the shingles of each counter are; as many numbers as there are counters, however many sets."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, "u4")
        for batch in batches:
            for found in _hashes(batch["shingles"]):
                np.add.at(total, (found % np.uint64(COUNTERS)).astype("i8"), 1)
        parts = np.minimum(total, 255).astype("u1").reshape(64, -1)
        yield pa.RecordBatch.from_pydict({"part": pa.array(range(len(parts)), pa.int32()), "counts": [p.tobytes() for p in parts]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(c, "u1") for c in rows["counts"]], axis=0, dtype="i8")
        return pd.DataFrame({"part": rows["part"].iloc[:1], "counts": [np.minimum(total, 255).astype("u1").tobytes()]})

    counted = sets.select("shingles").mapInArrow(count, "part int, counts binary").groupBy("part").applyInPandas(add, "part int, counts binary")
    return np.frombuffer(b"".join(r["counts"] for r in sorted(counted.collect())), "u1")


def _rare_pairs(sets: DataFrame, wanted: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components in ``wanted`` (key, component, lacks) that share one of their rarest shingles.

    The larger set of a pair must be one that lacks other entries. Two similar sets share so many shingles that the rarest ones
    of each, a fifth of the larger set and less of the smaller one for a similarity of 80 percent, have one in common. For the rarest
    one in common, all others follow in the order of rarity, so both sets must have enough shingles from there on.
    """
    wanted = wanted.join(sets.select("key", "size", "parity"), "key")
    sets = with_likely(sets, wanted, ["key"]).where("likely").select("key", "shingles")
    common = _how_common(sets)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            entries = []
            for key, found in zip(batch["key"].to_pylist(), _hashes(batch["shingles"]), strict=True):
                counts = common[(found % np.uint64(COUNTERS)).astype("i8")]
                order = np.lexsort((found, counts))
                smaller = len(found) - -(-2 * percent * len(found) // (100 + percent)) + 1
                larger = len(found) - -(-percent * len(found) // 100) + 1
                place = np.arange(larger)
                rows = pd.DataFrame({"shingle": found[order[:larger]].view("i8"), "key": key, "far": place >= smaller, "rest": len(found) - place})
                # No other set holds a shingle that was counted once.
                entries.append(rows[counts[order[:larger]] > 1])
            yield pa.RecordBatch.from_pandas(pd.concat(entries), preserve_index=False)

    entries = sets.mapInArrow(rarest, "shingle long, key long, far boolean, rest long").join(wanted, "key").where("lacks or not far")
    useful = entries.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.max("lacks").alias("any"))
    entries = entries.join(useful.where("low != high and any").select("shingle"), "shingle")
    larger = entries.where("lacks").select("shingle", *(F.col(c).alias(f"{c}_a") for c in ("key", "size", "component", "parity", "rest")))
    enough = F.least("rest", "rest_a") * (100 + percent) >= percent * (F.col("size") + F.col("size_a"))
    fits = (F.col("size") <= F.col("size_a")) & (F.col("component") != F.col("component_a")) & enough & _may_link(percent)
    pairs = entries.where("not far").join(larger, "shingle").where(fits)
    return pairs.select(F.least("key_a", "key").alias("a"), F.greatest("key_a", "key").alias("b")).distinct()


def group_similar(documents: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """Groups of ``documents`` (doc_id, text) connected by a Jaccard similarity of at least ``percent``, 50 to 100.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that links reach, the document's own included.
    """
    spark, folder = documents.sparkSession, new_run_dir(documents.sparkSession, "similar")
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    nameless, documents = documents.where("doc_id is null"), documents.where("doc_id is not null")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = _store(spark, _index(documents, percent, words, parts), f"{folder}/index")
    outline = index.where("group is null").select("doc_id", "size", F.when(F.col("size") > 0, F.col("key")).alias("key"), "spare")
    groups = index.where("group is not null").groupBy("group", "key").agg(
        F.max("members").alias("members"), F.sum("entries").alias("entries")
    )

    # The larger set of a linked pair shares more entries than it can spare. Large groups matter only to sets that
    # have too few entries without them.
    distinct = outline.where("key is not null").groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), F.first("size").alias("size"), F.first("spare").alias("spare")
    )
    in_large = F.when(F.col("members") > LARGE_GROUP, F.col("entries")).otherwise(0)
    shared = groups.groupBy("key").agg(
        F.sum("entries").alias("shared"), F.sum(in_large).alias("lost"), F.sum(F.col("entries") * F.col("members")).alias("company")
    )
    involved = shared.join(distinct, "key").select(
        "key", "doc_id", "size", "spare", "company", (F.col("shared") > F.col("spare")).alias("can_link"), (F.col("spare") - F.col("lost")).alias("left")
    )
    members = groups.join(involved, "key").select(
        "group", "key", "size", "members", "entries", "spare", "left", "company",
        (F.col("can_link") & ((F.col("left") < 0) | (F.col("members") <= LARGE_GROUP))).alias("asks"),
    )
    most_typical = F.max(F.struct("company", "key"))["key"]
    asked = members.groupBy("group").agg(most_typical.alias("leader"), F.max("asks").alias("asked")).where("asked").drop("asked")
    members = _store(spark, members.drop("company").join(asked, "group"), f"{folder}/members")

    needed = members.select("key").distinct().join(involved, "key").select("key", "doc_id")
    texts = with_likely(documents, needed, ["doc_id"]).where("likely").join(needed, "doc_id").select("key", "text")
    sets = _store(spark, texts.mapInArrow(_shingled(words), "key long, size long, parity array<long>, shingles array<long>"), f"{folder}/sets")

    def sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(words)
        for batch in batches:
            yield pd.DataFrame({"n_shingles": [len(shingler.shingles(t)) for t in batch["text"]]})

    lacks, near = F.col("left") < 0, F.least("size", "size_a") * 100 >= percent * F.greatest("size", "size_a")

    def leaders(rows: DataFrame) -> DataFrame:
        return rows.select("group", F.col("left").alias("need"), *(F.col(c).alias(f"{c}_a") for c in ("key", "size", "component")))

    def connected(pairs: DataFrame, name: str) -> DataFrame | None:
        """Components by all links found so far, those among ``pairs`` included."""
        found = _store(spark, _linked(pairs, sets, percent, f"{folder}/pairs-{name}"), f"{folder}/links-{name}")
        links.append(found)
        together = reduce(DataFrame.union, links)
        return None if together.isEmpty() else _store(spark, connected_components(together), f"{folder}/components-{name}")

    links: list[DataFrame] = []
    ordered = F.least("key_a", "key").alias("a"), F.greatest("key_a", "key").alias("b")
    now = _with_components(members, None)
    pairs = now.join(leaders(now.where(F.col("key") == F.col("leader"))), "group").where(near & (F.col("key") != F.col("key_a")))
    components = connected(pairs.select(*ordered).distinct(), "leaders")

    # The larger set leads its small groups, so all entries it shares there are counted; a link needs more than it can spare.
    now = _with_components(members.where(F.col("members") <= LARGE_GROUP), components)
    pairs = now.join(leaders(now.where(F.col("asks") & ~lacks)), "group").where((F.col("component") != F.col("component_a")) & near)
    pairs = pairs.where("size <= size_a").groupBy("key_a", "key").agg(F.sum("entries").alias("n"), F.max("need").alias("need")).where("n > need")
    components = connected(pairs.select(*ordered).distinct(), "small")

    # Sets that need large groups, and all that they may be similar to.
    now = _with_components(members, components)
    parted = now.groupBy("group").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.max(F.col("asks") & lacks).alias("open")
    )
    wanted = now.join(parted.where("open and low != high").select("group"), "group").groupBy("key").agg(
        F.first("component").alias("component"), F.max(F.col("asks") & lacks).alias("lacks")
    )
    wanted = _store(spark, wanted, f"{folder}/wanted")
    if not wanted.isEmpty():
        components = connected(_rare_pairs(sets, wanted, percent), "rare")
    labels = distinct.select("key", "doc_id")
    if components is not None:
        labels = _with_components(labels, components)
        smallest = labels.groupBy("component").agg(F.min("doc_id").alias("component_id"))
        labels = labels.join(smallest, "component").select("key", "component_id")
    else:
        labels = labels.withColumnRenamed("doc_id", "component_id")
    grouped = outline.join(labels, "key", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
    nothing = F.lit(None).cast("long")
    alone = nameless.select("text").mapInPandas(sizes, "n_shingles long")
    return grouped.union(alone.select(nothing.alias("doc_id"), "n_shingles", nothing.alias("component_id")))
