"""Removes passages that repeat an earlier document, by rolling hashes of every window of so many words.

A window is removed from every document but that with the smallest doc_id in which its words start. Windows are hashed by
the method of Rabin and Karp. Each task first settles the windows that repeat among its own documents and hands on one
document for each, so a passage that a third of the corpus shares reaches another task once per batch of texts, not once
per document. The rest is dealt to buckets, and the removed windows of a document are merged into the longest intervals that
they cover without a gap. Windows count as equal if they share a bucket and 56 bits of their hashes.

Rows: a null text has no words. A document with fewer words than a window keeps them all. A document without an id keeps
its words and takes no part. Repeated rows are one document, so neither removes the other's words; nor do different texts with
one id. Clashing columns do not matter, as only doc_id and text are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.byte_planes import from_planes, to_planes
from eventide.llm.word_hashes import WordHasher, mix, windows

#: Words that a task gathers before it hands their windows on.
FLUSH_WORDS = 500_000
_PLACE = np.dtype([("doc_id", "<i8"), ("text", "<u4"), ("start", "<u4")])
_FOUND = ["doc_id", "check", "spans"]
_SPAN = np.dtype([("start", "<u4"), ("end", "<u4")])


def pack(hashes: np.ndarray, places: np.ndarray) -> bytes:
    """Windows with their places in few bytes: places as differences, whose bytes are nearly all zero and compress well.

    Seven bytes of a hash are kept, as windows are compared only within their bucket.
    """
    steps = [to_planes(np.diff(places[f], prepend=places[f].dtype.type(0))) for f in _PLACE.names]
    return b"".join([hashes.view("u1").reshape(-1, 8)[:, :7].tobytes(), *steps])


def unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """What ``pack`` was given, without the last byte of the hashes."""
    data = np.frombuffer(packed, "u1")
    n = len(data) // (7 + _PLACE.itemsize)
    hashes, places, at = np.zeros((n, 8), "u1"), np.empty(n, _PLACE), 7 * n
    hashes[:, :7] = data[:at].reshape(n, 7)
    for field, (kind, _) in _PLACE.fields.items():
        places[field] = np.cumsum(from_planes(data[at : at + n * kind.itemsize], kind), dtype=kind)
        at += n * kind.itemsize
    return hashes.view("u8")[:, 0], places


def buckets_of(words: np.ndarray, length: int, parts: int) -> np.ndarray:
    """The bucket of each window, by the least hash of the shorter runs in it, which neighbouring windows mostly share."""
    runs = windows(words, min(5, length))
    count = len(words) - length + 1
    least = np.minimum.reduce([runs[k : count + k] for k in range(len(runs) - count + 1)])
    return mix(least) % np.uint64(parts)


def intervals(starts: np.ndarray, length: int) -> np.ndarray:
    """The intervals that windows of ``length`` words at sorted ``starts`` cover, touching ones merged."""
    first = np.flatnonzero(np.concatenate([[True], np.diff(starts.astype("i8")) > length])[: len(starts)])
    spans = np.empty(len(first), _SPAN)
    spans["start"] = starts[first]
    spans["end"] = starts[np.append(first[1:], len(starts)) - 1][: len(first)] + length
    return spans


def _by_document(places: np.ndarray, length: int) -> pd.DataFrame:
    """One row per document of ``places`` with its intervals."""
    places = places[np.lexsort((places["start"], places["text"], places["doc_id"]))]
    new = (places["doc_id"][1:] != places["doc_id"][:-1]) | (places["text"][1:] != places["text"][:-1])
    cuts = np.flatnonzero(np.concatenate([[True], new, [True]])) if len(places) else np.zeros(1, int)
    found = places[cuts[:-1]]
    spans = [intervals(places["start"][a:b], length).tobytes() for a, b in zip(cuts, cuts[1:], strict=False)]
    return pd.DataFrame({"doc_id": found["doc_id"], "check": found["text"].astype("i8"), "spans": spans})


def _split(hashes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the windows by hash and document, and which of them start in an earlier document too."""
    order = np.lexsort((places["doc_id"], hashes))
    hashes, ids = hashes[order], places["doc_id"][order]
    new = np.concatenate([[True], hashes[1:] != hashes[:-1]])[: len(hashes)]
    first = np.maximum.accumulate(np.where(new, np.arange(len(hashes)), 0))
    return order, ids > ids[first]


def repeated_spans(documents: DataFrame, length: int) -> DataFrame:
    """``(doc_id, check, spans)``: intervals of repeated words of the text with the checksum ``check``, in several rows."""
    # A task brings together the windows of one bucket at a time.
    parts = 3 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, found, owners, size = WordHasher(), [], [], 0

        def buckets() -> pd.DataFrame:
            hashes, part = (np.concatenate(x) for x in zip(*found, strict=True))
            counts = [len(x) for x, _ in found]
            places = np.empty(len(hashes), _PLACE)
            ids, checks = zip(*owners, strict=True)
            places["doc_id"], places["text"] = np.repeat(ids, counts), np.repeat(np.array(checks, "u4"), counts)
            places["start"] = np.arange(len(hashes)) - np.repeat(np.cumsum(counts) - counts, counts)
            order, repeated = _split(hashes, places)
            settled = _by_document(places[order[repeated]], length)
            order = np.sort(order[~repeated])
            order = order[np.argsort(part[order], kind="stable")]
            cuts = np.searchsorted(part[order], np.arange(parts + 1))
            rows = [(k, pack(hashes[order[a:b]], places[order[a:b]])) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
            dealt = pd.concat([pd.DataFrame(rows, columns=["part", "windows"]), settled.assign(part=np.arange(len(settled)) % parts)])
            return dealt.reindex(columns=["part", "windows", *_FOUND]).astype({"doc_id": "Int64", "check": "Int64"})

        for batch in batches:
            for doc_id, text, check in zip(batch["doc_id"], batch["text"], batch["check"], strict=True):
                words = hasher.words(text.encode("utf-8", "surrogatepass"))
                if len(words) >= length:
                    found.append((windows(words, length), buckets_of(words, length, parts)))
                    owners.append((doc_id, check))
                    size += len(words)
                if size >= FLUSH_WORDS:
                    yield buckets()
                    found, owners, size = [], [], 0
        if found:
            yield buckets()

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        dealt = rows["windows"].notna()
        parts = [(np.empty(0, "u8"), np.empty(0, _PLACE)), *map(unpack, rows.loc[dealt, "windows"])]
        hashes, places = (np.concatenate(x) for x in zip(*parts, strict=True))
        order, repeated = _split(hashes, places)
        return pd.concat([_by_document(places[order[repeated]], length), rows.loc[~dealt, _FOUND]])

    texts = documents.where("doc_id is not null and text is not null").select("doc_id", "text", F.crc32("text").alias("check"))
    dealt = texts.mapInPandas(deal, "part int, windows binary, doc_id long, check long, spans binary")
    return dealt.groupBy("part").applyInPandas(find, "doc_id long, check long, spans binary")


def remove_repeats(documents: DataFrame, length: int = 13) -> DataFrame:
    """Each of ``documents`` (doc_id, text) without the passages of at least ``length`` words that an earlier one holds.

    Returns doc_id, n_words, n_removed, removed (the intervals of removed words: start, end) and text, the kept words joined by
    one space. What repeats is judged on the texts as given.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    spans = repeated_spans(documents, length).groupBy("doc_id", "check").agg(F.collect_list("spans").alias("spans"))
    texts = documents.withColumn("check", F.crc32("text"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, found in zip(batch["text"], batch["spans"], strict=True):
                words = (text or "").encode("utf-8", "surrogatepass").split()
                removed = []
                if found is not None:
                    spans = np.frombuffer(b"".join(found), _SPAN)
                    change = np.bincount(spans["start"], minlength=len(words) + 1) - np.bincount(spans["end"], minlength=len(words) + 1)
                    covered = np.cumsum(change) > 0
                    edges = np.flatnonzero(np.diff(covered, prepend=False)).tolist()
                    removed = [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2], strict=True)]
                    kept = [w for a, b in zip([0, *edges[1::2]], [*edges[::2], len(words)], strict=True) for w in words[a:b]]
                else:
                    kept = words
                rows.append((len(words), len(words) - len(kept), removed, b" ".join(kept).decode("utf-8", "surrogatepass")))
            yield pd.concat([batch[["doc_id"]], pd.DataFrame(rows, columns=["n_words", "n_removed", "removed", "text"], index=batch.index)], axis=1)

    schema = "doc_id long, n_words long, n_removed long, removed array<struct<start: int, end: int>>, text string"
    return texts.join(spans, ["doc_id", "check"], "left").select("doc_id", "text", "spans").mapInPandas(cut, schema)
