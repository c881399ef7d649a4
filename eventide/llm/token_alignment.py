"""Aligns the tokens that two tokenizers make of the same texts, and counts which tokens go together.

Both tokenizers encode a whole text. Where a token of each ends at the same byte, the tokens up to there form a group, and all
tokens of a group are linked across the two. Documents are handled in chunks, whose tokens are aligned all at once.

How many documents link a pair of ids is counted over the whole corpus. A chunk tells how
many of its documents hold each of its pairs, and gets back the counts of the corpus, so what travels grows with
the different pairs of each chunk and not with those of each document.

Rows: documents whose text is null or empty, or whose tokens do not spell it, have no tokens: all their numbers are 0 and their
groups are empty. Repeated rows count as documents of their own, and so do documents without an id. Other columns are ignored.
"""

from __future__ import annotations

import functools
import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.byte_planes import from_planes, to_planes
from eventide.llm.encoder import text_encoder

#: Tokens of the first tokenizer that make a chunk of documents.
CHUNK_TOKENS = 400_000
_NUMBERS = ("n_a", "n_b", "n_groups", "n_links")


class Vocabulary:
    """The bytes of each id's token, and how many they are."""

    def __init__(self, tokens: dict[int, bytes]):
        self.tokens = tokens
        self.lengths = np.zeros(max(tokens) + 1, "i8")
        for i, token in tokens.items():
            self.lengths[i] = len(token)


class PieceEncoder:
    """A sentencepiece model, which puts a space before each text by itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self._model = model = SentencePieceProcessor(model_file=path)
        self.encode = model.encode

        def token(i: int) -> bytes:
            piece = model.id_to_piece(i)
            return bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()

        self.token_bytes = {i: token(i) for i in range(model.vocab_size()) if not model.is_control(i) and not model.is_unknown(i)}


@functools.lru_cache(maxsize=2)
def _encoders(byte_file: str, piece_file: str) -> tuple:
    a, b = text_encoder(byte_file), PieceEncoder(piece_file)
    words = Vocabulary(a.token_bytes), Vocabulary(b.token_bytes)
    # Each id as text, with each sign that may follow it.
    signed = [f"{i}{sign}" for i in range(max(len(w.lengths) for w in words)) for sign in ",|;"]
    return a, b, *words, signed


def _repeated(first: np.ndarray, times: np.ndarray) -> np.ndarray:
    """For each k the numbers ``first[k]``, ``first[k] + 1`` and so on, ``times[k]`` of them."""
    return np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())


class Chunk:
    """Encodes documents and aligns them together."""

    def __init__(self, byte_file: str, piece_file: str, full: bool):
        self._a, self._b, self._words_a, self._words_b, self._signed = _encoders(byte_file, piece_file)
        self._full = full
        self.clear()

    def clear(self) -> None:
        """Start the next chunk."""
        self._ids, self._tokens, self.size = [], [], 0

    def add(self, doc_id: int | None, text: str | None) -> None:
        a = b = np.empty(0, "i8")
        if text:
            spaced = " " + text
            found, pieces = self._a.encode_plain(spaced), self._b.encode(text)
            if b"".join(map(self._words_b.tokens.get, pieces, [b""] * len(pieces))) == spaced.encode("utf-8", "surrogatepass"):
                a, b = found.astype("i8"), np.array(pieces, "i8")
        self._ids.append(None if pd.isna(doc_id) else int(doc_id))
        self._tokens.append((a, b))
        self.size += len(a) + 100

    def _spell(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> list[str]:
        """Each id with the sign after it, in the order of the groups' text."""
        at_a = np.arange(len(a)) + np.repeat(np.cumsum(size_b) - size_b, size_a)
        at_b = np.arange(len(b)) + np.repeat(np.cumsum(size_a), size_b)
        place = np.empty(len(a) + len(b), "i8")
        place[at_a], place[at_b] = 3 * a, 3 * b
        place[at_a[last_a]] += 1
        place[at_b[last_b]] += 2
        return list(map(self._signed.__getitem__, place.tolist()))

    def row(self) -> dict:
        """The chunk's documents, its different pairs of linked ids, and how many documents hold each."""
        counts = np.array([(len(a), len(b)) for a, b in self._tokens], "i8").reshape(-1, 2)
        a, b = (np.concatenate(x) for x in zip(*self._tokens, strict=True))
        # Both sides spell the same bytes, so a document's end is a shared end, and groups stay within documents.
        end_a, end_b = np.cumsum(self._words_a.lengths[a]), np.cumsum(self._words_b.lengths[b])
        last_a, last_b = (np.flatnonzero(np.isin(x, y, assume_unique=True)) for x, y in ((end_a, end_b), (end_b, end_a)))
        size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        document = np.searchsorted(np.cumsum(counts[:, 0]), last_a, "right")

        # All links, by the ids of A and then those of B in their group.
        per_token = np.repeat(size_b, size_a)
        linked = b[_repeated(np.repeat(last_b - size_b + 1, size_a), per_token)]
        pairs, pair_of = np.unique(np.repeat(a, per_token) << 32 | linked, return_inverse=True)
        n_links = size_a * size_b
        held, times = np.unique(np.repeat(document, n_links) * len(pairs) + pair_of, return_counts=True)
        of_document, pair = np.divmod(held, max(1, len(pairs)))

        signed, cuts = self._spell(a, b, last_a, last_b, size_a, size_b), np.cumsum(counts.sum(axis=1)).tolist()
        spelled = ("".join(signed[i:k])[:-1] for i, k in zip([0, *cuts], cuts, strict=False))
        groups = [s if self._full or not s else hashlib.sha256(s.encode()).hexdigest() for s in spelled]
        sums = [np.bincount(document, minlength=len(counts)), np.bincount(document, weights=n_links, minlength=len(counts)).astype("i8")]
        return {
            "chunk": uuid.uuid4().int >> 65, "doc_id": self._ids, "numbers": np.column_stack([counts, *sums]).astype("<i8").tobytes(),
            "groups": groups, "held": to_planes(np.diff(held, prepend=0)), "times": to_planes(times.astype("u4")),
            "pairs": pairs, "documents": np.bincount(pair, minlength=len(pairs)),
        }


_CHUNK = (
    "chunk long, doc_id array<long>, numbers binary, groups array<string>, held binary, times binary, pairs array<long>, documents array<long>"
)


def align_documents(documents: DataFrame, byte_file: str, piece_file: str, path: str, full: bool = False) -> DataFrame:
    """Aligns the ids of ``byte_file`` (A) and ``piece_file`` (B) over ``documents`` (doc_id, text); keeps chunks under ``path``.

    Returns per document doc_id, n_a and n_b (its tokens), n_groups, n_links, n_best (links to the B id that most
    documents link to their A id), count_sum (documents that hold a link's pair, summed over the links) and groups: ids
    written as ``a1,a2|b1;a3|b2,b3`` if ``full``, else the SHA-256 of that text, which takes less room.
    """

    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk = Chunk(byte_file, piece_file, full)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                chunk.add(doc_id, text)
                if chunk.size >= CHUNK_TOKENS:
                    yield pd.DataFrame([chunk.row()])
                    chunk.clear()
        if chunk.size:
            yield pd.DataFrame([chunk.row()])

    documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(chunks, _CHUNK).write.parquet(path)
    stored = documents.sparkSession.read.parquet(path)

    held = stored.select("chunk", F.inline(F.arrays_zip("pairs", "documents"))).withColumn("a", F.shiftright("pairs", 32))
    counted = held.withColumn("n", F.sum("documents").over(Window.partitionBy("a", "pairs")))
    counted = counted.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("a")))
    answers = counted.groupBy("chunk").agg(F.array_sort(F.collect_list(F.struct("pairs", "n", "best"))).alias("found"))
    answers = answers.select("chunk", F.col("found.n").alias("n"), F.col("found.best").cast("array<int>").alias("best"))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                numbers = np.frombuffer(row.numbers, "<i8").reshape(-1, len(_NUMBERS))
                rows = pd.DataFrame(numbers, columns=_NUMBERS).assign(n_best=0, count_sum=0)
                if row.n is not None:
                    document, pair = np.divmod(np.cumsum(from_planes(row.held, "i8")), len(row.n))
                    times = from_planes(row.times, "u4").astype("i8")
                    np.add.at(rows["n_best"].to_numpy(), document, times * row.best[pair])
                    np.add.at(rows["count_sum"].to_numpy(), document, times * row.n[pair])
                yield rows.assign(doc_id=pd.array(row.doc_id, "Int64"), groups=row.groups)

    columns = ["doc_id", *_NUMBERS, "n_best", "count_sum"]
    chunks_with_counts = stored.drop("pairs", "documents").join(answers, "chunk", "left")
    return chunks_with_counts.mapInPandas(score, ", ".join([*(f"{c} long" for c in columns), "groups string"]))
