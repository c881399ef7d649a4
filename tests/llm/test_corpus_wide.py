"""Operators whose result for one row depends on the whole table, against brute force. All texts and vectors are made up."""

import collections
import math
import random
import time
import re

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from eventide.llm import repeated_passages, token_alignment, whitening
from eventide.llm.encoder import byte_alphabet, tokenizer_file

FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"
ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "  Hello, wörld's 123!  two  spaces ", "<|endoftext|>x </s> <unk>", "▁ sign", "a\x1cb\x85c\t d", "word " * 3_000,
    "x" * 3_000, "한국어 😀 ½ ⅷ", "same text here", "same text here",
]


def _texts(draw, n):
    words = ["".join(draw.choices("abcdefghé", k=draw.randrange(2, 9))) for _ in range(300)]
    passage, texts = draw.choices(words, k=40), []
    for k in range(n):
        own = draw.choices(words, k=draw.randrange(60))
        start = draw.randrange(30)
        texts.append(" ".join(own + passage[start : start + draw.randrange(20)] * (k % 3) + draw.choices(words, k=5)))
    return texts


def _documents(spark, texts):
    rows = [(7 * i % 1009, t, "clash", -1) for i, t in enumerate(texts)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, spans string, n_words int").repartition(5)


def _without_repeats(rows, n):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t, *_ in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - n + 1):
            first.setdefault(tuple(words[i][k : k + n]), i)
    kept = {}
    for i, found in words.items():
        gone = {k + j for k in range(len(found) - n + 1) if first[tuple(found[k : k + n])] < i for j in range(n)}
        kept[i] = len(found), len(gone), " ".join(w for k, w in enumerate(found) if k not in gone)
    return kept


@pytest.mark.parametrize("length", [3, 13])
@pytest.mark.parametrize("flush", [200, 1_000_000])
def test_repeated_passages(spark, monkeypatch, length, flush):
    monkeypatch.setattr(repeated_passages, "FLUSH_WORDS", flush)
    rows, documents = _documents(spark, [*ODD_TEXTS, *_texts(random.Random(length), 150)])
    got = repeated_passages.remove_repeats(documents, length).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in got} == _without_repeats(rows, length)
    for r in got:
        edges = [x for span in r["removed"] for x in span]
        assert edges == sorted(set(edges)) and sum(b - a for a, b in r["removed"]) == r["n_removed"]


def test_repeated_passages_of_rows_with_one_id_or_none(spark):
    long, other = " ".join(map(str, range(20))), " ".join(map(str, range(50, 70)))
    rows = [(2, long), (2, long), (2, f"{other} {long}"), (5, f"x {long}"), (1, other), (None, long), (None, None)]
    got = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(2, 0), (2, 0), (2, 20), (5, 20), (1, 0), (None, 0), (None, 0)]
    assert sorted(((r["doc_id"], r["n_removed"]) for r in got), key=str) == sorted(want, key=str)


def _aligned(rows):
    a, alphabet = Tokenizer.from_file(tokenizer_file(FILES[0])), byte_alphabet()
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(FILES[1]))
    found, counts = {}, collections.Counter()
    for i, text, *_ in rows:
        found[i] = 0, 0, []
        if not text:
            continue
        left, right = a.encode(" " + text, add_special_tokens=False), b.encode(text)
        spelled = [[bytes(map(alphabet.get, t)) for t in left.tokens]]
        spelled.append([bytes([int(b.id_to_piece(t)[3:5], 16)]) if b.is_byte(t) else b.id_to_piece(t).replace("▁", " ").encode() for t in right])
        if any(b"".join(s) != (" " + text).encode() for s in spelled):
            continue
        ends = [np.cumsum([len(t) for t in s]).tolist() for s in spelled]
        groups, i0, j0 = [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            i1, j1 = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append((left.ids[i0:i1], right[j0:j1]))
            i0, j0 = i1, j1
        found[i] = len(left.ids), len(right), groups
        counts.update({(x, y) for g in groups for x in g[0] for y in g[1]})
    best = collections.Counter()
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    for i, (n_a, n_b, groups) in found.items():
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        yield i, (n_a, n_b, len(groups), len(links), sum(counts[x] == best[x[0]] for x in links), sum(counts[x] for x in links), text)


@pytest.mark.parametrize("chunk", [500, 400_000])
def test_token_alignment(spark, scratch, monkeypatch, chunk):
    monkeypatch.setattr(token_alignment, "CHUNK_TOKENS", chunk)
    rows, documents = _documents(spark, [*ODD_TEXTS, *_texts(random.Random(1), 60)])
    got = token_alignment.align_documents(documents, *map(tokenizer_file, FILES), f"{scratch}/chunks", full=True).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == dict(_aligned(rows))


def test_alignment_costs_less_than_encoding():
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefghij", k=9)) for _ in range(60_000)]
    shares = []
    for _ in range(3):
        chunk, start = token_alignment.Chunk(*map(tokenizer_file, FILES), full=False), time.process_time()
        for k in range(0, len(words), 300):
            chunk.add(k, " ".join(words[k : k + 300]))
        encoded = time.process_time()
        chunk.row()
        shares.append((time.process_time() - encoded) / (encoded - start))
    assert min(shares) < 1, shares


def _check_whitening(vectors, model, count):
    x = np.array([[math.floor(1024 * c) + 100_000 for c in v] for v in vectors.values()], object)
    n, sums = len(x), x.sum(axis=0)
    got = {r["vec_id"]: r for r in model.transform(count).collect()}
    assert got.keys() == vectors.keys()
    assert [got[i]["deviation"] for i in vectors] == [int(sum((n * row - sums) ** 2)) for row in x]
    white = np.array([got[i]["whitened"] for i in vectors])
    assert np.abs(white.T @ white / n - np.eye(white.shape[1])).max() < 1e-9 and model.identity_error < 1e-9
    z = (x - sums / n).astype(float)
    variances = np.linalg.eigvalsh(z.T @ z / n)[::-1][: white.shape[1]]
    assert np.allclose(model.variances[:count], variances, rtol=1e-9) and np.isclose(model.total, (z**2).sum() / n)
    return white


def test_whitening(spark):
    draw = np.random.default_rng(2)
    found = draw.normal(size=(200, 6)) * [1, 30, 1, 0.1, 1, 1]
    found[:, 5] = found[:, 0] - 0.5  # dependent
    found[:, 4] = 3.0  # no variance
    vectors = {i: v.tolist() for i, v in enumerate(found)}
    odd = [(900, None), (901, [None] * 6), (902, [float("inf")] * 6), (903, [1.0]), (904, []), (905, [1e300] * 6), (906, [float("nan")] * 6)]
    rows = [(i, v, "clash") for i, v in [*vectors.items(), *odd]]
    model = whitening.Whitening(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string").repartition(4))
    assert model.n == 200 and len(model.variances) == 4
    assert _check_whitening(vectors, model, 8).shape == (200, 4)


def test_operators_on_empty_tables(spark, scratch):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages.remove_repeats(documents).count() == 0
    assert token_alignment.align_documents(documents, *map(tokenizer_file, FILES), f"{scratch}/chunks").count() == 0
    for rows in ([], [(1, [2.0, 3.0])]):
        model = whitening.Whitening(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
        assert [r["whitened"] for r in model.transform(8).collect()] == [[]] * len(rows)
