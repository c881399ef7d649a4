"""The training-data operators against brute force, exact round trips and held-out accuracy. All texts, pages, vectors
and credentials here are made up for the tests."""

import base64
import hashlib
import random
import re
import zlib
from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from eventide.llm import bit_sliced, grid_join, html_text, packing, private_data, segment_join, token_store, toxicity
from eventide.llm import trie_tokenizer, web_archive
from eventide.llm.encoder import text_encoder, tokenizer_file

ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "Hello, wörld's 123!  two  spaces ", "<|endoftext|>x", "it's 'll\x1cΟΔΟΣ İ\x85é", "same text " * 9,
    "same text " * 9, "word " * 30_000, "x" * 3_000, "한국어 😀 ½ ⅷ",
]
DOCUMENTS = "doc_id long, text string, n_tokens string"


@pytest.fixture(scope="module")
def odd_documents(spark):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(ODD_TEXTS)], DOCUMENTS)


def library(name):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file(name))


def byte_ids(text):
    return [*library("byte_bpe_50k.json").encode(text or "", add_special_tokens=False).ids, 2]


def test_token_store_round_trip_and_random_access(spark, odd_documents, scratch):
    path = f"{scratch}/store"
    token_store.write_store(odd_documents, path, tokenizer_file("byte_bpe_50k.json"), 2)
    rows = token_store.read_documents(spark, path).orderBy("doc_id").collect()
    every = []
    for row, text in zip(rows, ODD_TEXTS, strict=True):
        ids = byte_ids(text)
        assert (row["start"], row["n_tokens"]) == (len(every), len(ids))
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        every += ids
    for position in (0, 7, 40, len(every) - 1):
        assert token_store.read_token(spark, path, position) == every[position]
    with pytest.raises(IndexError):
        token_store.read_token(spark, path, len(every))


def test_levels_of_wide_ids():
    ids = np.random.default_rng(1).integers(0, 2**32, 5_000) >> np.random.default_rng(2).integers(0, 32, 5_000)
    levels = token_store.split_levels(ids)
    assert (token_store.join_levels(levels) == ids).all()
    assert all(token_store.token_at(levels, k) == ids[k] for k in range(0, 5_000, 37))


def test_packing_places_every_piece_once(odd_documents, scratch):
    pieces = packing.token_pieces(odd_documents, tokenizer_file("byte_bpe_50k.json"), 2, 64)
    rows = packing.pack(pieces, 64, f"{scratch}/pieces").collect()
    held, texts = {}, {}
    for r in rows:
        held.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        texts.setdefault(r["doc_id"], []).append((r["piece"], r["start"], r["length"], r["ids_crc32"]))
    for places in held.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    for i, text in enumerate(ODD_TEXTS):
        ids = byte_ids(text)
        for _, start, length, crc in sorted(texts[i]):
            assert zlib.crc32(np.array(ids[start : start + length], "<u4").tobytes()) == crc
            assert length == 64 or start == 0
        assert sum(p[2] for p in texts[i]) == len(ids)


def test_pieces_are_made_and_numbered_one_after_the_other(spark, scratch):
    # Making and numbering them in one pass would keep two Python processes per core.
    pieces = packing.token_pieces(spark.createDataFrame([(1, "a b c"), (2, None)], "doc_id long, text string"), tokenizer_file("byte_bpe_50k.json"), 2, 4)
    placed = packing.pack(pieces, 4, scratch)
    made = spark.read.parquet(f"{scratch}/pieces")
    assert made.columns == pieces.columns
    assert sorted(map(tuple, made.collect())) == sorted(map(tuple, placed.select(*made.columns).collect()))


def test_best_two_fit_replaces_the_smallest_piece():
    # 60 and 30 leave a gap of 10 in 100; 20 and 20 fill it.
    plan = packing.plan_sequences({60: 1, 30: 1, 20: 2}, 100)
    assert len({sequence for _, _, sequence, _ in plan}) == 2
    assert [n for n, _, sequence, _ in plan if sequence == 0] == [20, 20, 60]


def test_trie_encoding_equals_the_library():
    tokenizer, path = library("word_bpe_49k.json"), tokenizer_file("word_bpe_49k.json")
    draw = random.Random(3)
    texts = [t or "" for t in ODD_TEXTS] + ["".join(draw.choices("aehinorst'1é ", k=60)) for _ in range(300)]
    for text, (ids, decoded, n) in zip(texts, trie_tokenizer.trie_tokenizer(path).encode(texts), strict=True):
        want = tokenizer.encode(text, add_special_tokens=False).ids
        assert (ids, n) == (" ".join(map(str, want)), len(want)), text[:60]
        assert decoded == tokenizer.decode(want, skip_special_tokens=False)


def test_byte_encoder_equals_the_library():
    for text in ODD_TEXTS:
        assert [*text_encoder(tokenizer_file("byte_bpe_50k.json")).encode(text), 2] == byte_ids(text)


def brute_groups(texts, percent=80, n=5):
    sets = {}
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if label[a] < label[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    label[b], changed = label[a], True
    return {i: (len(s), label[i]) for i, s in sets.items()}


def test_similar_texts_with_common_passages_and_many_copies(spark):
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefgh", k=4)) for _ in range(400)]
    passage, base = draw.choices(words, k=60), draw.choices(words, k=120)
    texts = list(ODD_TEXTS[:10])
    for k in range(60):  # near copies of one text, and texts that only share a passage
        copy = list(base)
        for _ in range(k % 6):
            copy[draw.randrange(len(copy))] = "changed"
        texts += [" ".join(copy), " ".join(passage + draw.choices(words, k=15 + k))]
    for size in (3, 5, 6, 8, 9, 10, 14):
        some = draw.choices(words, k=size + 4)
        texts += [" ".join(some), " ".join([*some, "more"]), " ".join(some[:-1]).upper()]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    got = segment_join.group_similar(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == brute_groups([r[:2] for r in rows])


def test_similar_texts_without_an_id(spark):
    text = "one two three four five six"
    rows = [(1, text, ""), (2, text, ""), (None, text, ""), (None, None, "")]
    got = segment_join.group_similar(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert sorted(map(tuple, got), key=str) == [(1, 2, 1), (2, 2, 1), (None, 0, None), (None, 2, None)]


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(5)
    found = draw.normal(size=(300, 8))
    found[100:180] = found[7] + draw.normal(size=(80, 8)) * 0.1
    found[200:230] = found[3]
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(found)]
    rows += [(300, None, ""), (301, [0.0] * 8, ""), (302, [float("nan")] * 8, ""), (303, [None] * 8, ""), (304, [], "")]
    return found, spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string")


def test_near_vectors_equal_brute_force(vectors):
    found, frame = vectors
    unit = found / np.linalg.norm(found, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    label = np.arange(300)
    for _ in range(300):
        label = np.where(near, label, 999).min(axis=1)
    got = {r["vec_id"]: r for r in grid_join.near_vectors(frame, 0.95).collect()}
    assert len(got) == 305
    for i in range(300):
        assert (got[i]["n_links"], got[i]["component_id"]) == (near[i].sum() - 1, label[i])
    assert all((got[i]["n_links"], got[i]["component_id"]) == (0, i) for i in range(300, 305))


def test_sliced_search_equals_brute_force(vectors):
    found, frame = vectors
    whole = np.floor(64 * np.vstack([found, np.zeros(8)])).astype(int)
    ids = np.r_[0:300, 301]
    got = bit_sliced.search(frame, frame.where("vec_id % 50 = 0"), 7, 64.0).orderBy("query_id", "rank").collect()
    want = []
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        order = [k for k in np.lexsort((ids, -scores)) if ids[k] != q][:7]
        want += [(q, rank, ids[k], scores[k]) for rank, k in enumerate(order, 1)]
    assert [tuple(r) for r in got] == want


def test_sliced_search_with_repeated_ids(spark):
    rows = [(i, [float(i), 1.0]) for i in range(8)] + [(7, [7.0, 1.0]), (7, [9.0, 1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = bit_sliced.search(frame, frame.where("vec_id = 7"), 3, 1.0).collect()
    assert sorted((r["rank"], r["vec_id"]) for r in got) == [(rank, 7 - rank) for rank in (1, 2, 3) for _ in range(3)]


def test_one_row_stays_of_near_copies_with_equal_ids(spark):
    text, other = "one two three four five six", "seven eight nine ten eleven twelve"
    rows = [(3, text), (3, text), (5, text), (4, other), (4, "a b c d e f g"), (None, other)]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect())) == [(3, text), (4, "a b c d e f g"), (4, other)]


def test_main_text_leaves_out_the_frame():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><nav><a href="/x">Home</a></nav>
    <div class="cookie-notice">We use cookies, as all do, for many good reasons.</div>
    <article><h1>A &amp; B</h1><p>First, a long   paragraph with <b>bo</b>ld words; and more.<p>Short.<ul><li>one<li>two</ul>
    <script>var t="</p>";</script><form>Name <input></form></article>
    <div id="comments"><p>A reader says, at length, that all of this is wrong; and so on.</p></div><footer>&copy; us</footer>"""
    assert html_text.main_text(page) == "A & B First, a long paragraph with bold words; and more. Short. one two"
    assert [html_text.main_text(p) for p in (None, "", "<br>", "plain words")] == ["", "", "", "plain words"]


LONG = "A paragraph of some length, with marks; it has words enough to count as the text of a page."


def test_main_text_of_unmarked_articles_is_whole():
    halves = f"<div><p>{LONG} 1</p><p>{LONG} 2</p><p>{LONG} 3</p></div><div><p>{LONG} 4</p><p>{LONG} 5</p></div>"
    assert html_text.main_text(f"<body><nav>Home</nav>{halves}</body>") == " ".join(f"{LONG} {k}" for k in range(1, 6))
    beside = f"<div><h1>Title</h1><p>A lead, in short.</p><div><p>{LONG}</p><p>{LONG}</p></div></div>"
    page = f"<body><div><a href='/'>Home</a></div>{beside}<div>(c) us</div></body>"
    assert html_text.main_text(page) == f"Title A lead, in short. {LONG} {LONG}"
    articles = f"<article><p>{LONG}</p><p>{LONG}</p></article><article><p>{LONG}</p></article>"
    assert html_text.main_text(f"<body>{articles}</body>") == f"{LONG} {LONG} {LONG}"


def test_main_text_keeps_sections_named_like_asides():
    page = f"""<article><div class="article-header"><h1>Title</h1></div><p>{LONG}</p><h2 id="social-impact">Impact</h2><p>{LONG}</p>
    <section id="related-work"><h2><span id="notice">Work</span></h2><p>Short.</p></section><div class="search"><p>{LONG} {LONG}</p></div>
    <div class="share"><a href="/s">Share</a></div><div class="related"><p>Read on.</p></div><p class="hidden">{LONG} {LONG}</p></article>
    <div class="comments"><p>{LONG} {LONG}</p></div>"""
    assert html_text.main_text(page) == f"Title {LONG} Impact {LONG} Work Short. {LONG} {LONG}"


def test_personal_data():
    text = "Mail a.b@c.example.com or +1 (555) 010-9999, card 4111 1111 1111 1111, host 10.0.0.256 and 10.0.0.25; password=9f86d081884c7d"
    spans = private_data.all_spans(text, private_data.train_field())
    assert [(private_data.KINDS[k], text[a:b], fixed) for k, a, b, fixed in spans] == [
        ("email", "a.b@c.example.com", True), ("ip", "10.0.0.25", True), ("card", "4111 1111 1111 1111", True),
        ("phone", "+1 (555) 010-9999", True), ("secret", "9f86d081884c7d", False),
    ]
    assert private_data.all_spans(None, private_data.train_field()) == []


def test_personal_data_in_other_forms():
    # Made-up numbers and addresses that no fixed pattern matches whole.
    found = ["(555) 010-9999", "555-010-9998", "030 1234567", "4111.1111.1111.1111", "2001:db8::1", "jürgen.müller@mail.example.com"]
    text = "Call {} or {} or {}, card {}, host {} and mail {} now".format(*found)
    spans = private_data.all_spans(text, private_data.train_field())
    assert sorted((a, private_data.KINDS[k], text[a:b]) for k, a, b, fixed in spans if not fixed) == [
        (text.index(x), kind, x) for kind, x in zip(["phone"] * 3 + ["card", "ip", "email"], found, strict=True)
    ]
    plain = "On 2024-10-12 at 12:30:45, 1 250 000 people in 1990-1995 saw version 1.2.3 on pages 100-2000"
    assert private_data.all_spans(plain, private_data.train_field()) == []


def test_secrets_of_letters_only():
    # Made-up passwords.
    field = private_data.train_field()
    long = "correcthorse" * 9
    for text, secret in [("password=correcthorse", "correcthorse"), ('so "token": "opensesame".', "opensesame"), (f"DB_PASSWORD = {long} x", long)]:
        assert [(private_data.KINDS[k], text[a:b]) for k, a, b, _ in private_data.all_spans(text, field)] == [("secret", secret)]
    for text in ("the secret garden, a token of love", "password: required", "token = read_token()", "the password is wrong", "secret:"):
        assert private_data.all_spans(text, field) == []


def test_redaction_keeps_clean_texts(spark):
    rows = [(1, "ask a@b.example.com now", 0), (2, "nothing here", 12), (3, None, 0)]
    got = private_data.redact(spark.createDataFrame(rows, "doc_id long, text string, n_chars long")).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(1, "ask [email] now", 15), (2, "nothing here", 12), (3, None, None)]


def test_toxicity_on_held_out_texts(spark):
    draw = random.Random(6)
    plain = ["".join(draw.choices("abcdefghilmnoprst", k=5)) for _ in range(500)]
    rows = []
    for i in range(600):
        words = draw.choices(plain, k=30)
        if toxic := i % 4 == 0:
            words[draw.randrange(30)] = "grublo" + draw.choice(plain)  # an invented insult with any ending
        rows.append((i, " ".join(words), int(toxic)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.ToxicityModel(frame.where("doc_id < 400"))
    scored = model.score(frame.where("doc_id >= 400"), ["doc_id", "toxic"]).select("document.*", "score").collect()
    assert sum((r["score"] >= 0.3) == bool(r["toxic"]) for r in scored) >= 0.97 * len(scored)
    assert all(0 <= r["score"] <= 1 for r in scored)


def test_archive_round_trip(spark, scratch):
    pages = [(3, "http://www.b.example.com/X?q=1", "<p>é</p>"), (1, "http://a.example.com/", "<p>é</p>"), (2, None, None), (5, "x y\n", "a\r\n\r\nb")]
    web_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/w", "2026-01-01T00:00:00Z")
    web_archive.write_index(spark, f"{scratch}/w", f"{scratch}/i")
    got = {r["page_id"]: r for r in web_archive.read_index(spark, f"{scratch}/i").collect()}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert got[page_id]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert got[page_id]["payload_bytes"] == len(payload)
    assert [(got[i]["record_type"], got[i]["refers_to"]) for i in (1, 2, 3, 5)] == [("response", None), ("response", None), ("revisit", 1), ("response", None)]
    index = web_archive.CaptureIndex(spark, f"{scratch}/i")
    assert index.record(index.captures("http://a.example.com/")[0])[1] == "<p>é</p>".encode()
    assert index.captures("http://nowhere.example.com/") == []


def test_archive_of_pages_with_one_id_and_damaged_records(spark, scratch):
    pages = [(1, "u", "one"), (7, "u", "one"), (7, "u", "two"), (7, "u", "two"), (8, "u", "two"), (9, "u", "three")]
    web_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/w", "2026-01-01T00:00:00Z")
    got = web_archive.read_captures(spark, f"{scratch}/w").select("page_id", "payload_bytes", "record_type", "refers_to", "damaged").collect()
    assert sorted(map(tuple, got), key=str) == [
        (1, 3, "response", None, False), (7, 3, "response", None, False), (7, 3, "response", None, False), (7, 3, "revisit", 1, False),
        (8, 3, "revisit", 7, False), (9, 5, "response", None, False),
    ]
    for file in Path(f"{scratch}/w").glob("part-*"):
        (Path(scratch) / "d").mkdir(exist_ok=True)
        (Path(scratch) / "d" / file.name).write_bytes(file.read_bytes().replace(b"three", b"thr3e"))
    assert [r["page_id"] for r in web_archive.read_captures(spark, f"{scratch}/d").where("damaged").collect()] == [9]


def test_archive_of_pages_without_an_id(spark, scratch):
    pages = [(None, "http://a.example.com/", "x"), (None, "http://a.example.com/", "x"), (4, "http://a.example.com/", "x")]
    web_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/w", "2026-01-01T00:00:00Z")
    web_archive.write_index(spark, f"{scratch}/w", f"{scratch}/i")
    got = web_archive.read_index(spark, f"{scratch}/i").select("page_id", "record_type", "refers_to").collect()
    assert sorted(map(tuple, got), key=str) == [(4, "response", None), (None, "response", None), (None, "response", None)]
    index = web_archive.CaptureIndex(spark, f"{scratch}/i")
    assert [index.record(c)[1] for c in index.captures("http://a.example.com/")] == [b"x"] * 3


def test_empty_tables(spark, scratch):
    documents = spark.createDataFrame([], "doc_id long, text string, toxic int")
    token_store.write_store(documents, f"{scratch}/s", tokenizer_file("byte_bpe_50k.json"), 2)
    assert token_store.read_documents(spark, f"{scratch}/s").count() == 0
    pieces = packing.token_pieces(documents, tokenizer_file("byte_bpe_50k.json"), 2, 8)
    assert packing.pack(pieces, 8, f"{scratch}/p").count() == 0
    assert segment_join.group_similar(documents).count() == 0
    assert toxicity.ToxicityModel(documents).score(documents, ["doc_id"]).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert grid_join.near_vectors(vectors, 0.9).count() == 0
    assert bit_sliced.search(vectors, vectors, 3, 64.0).count() == 0


def test_filtering_stages_keep_columns_of_any_name(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").where("doc_id % 5 = 0")
    documents = documents.selectExpr("*", "'a' as score", "'b' as prediction", "'c' as row_number", "'d' as document", "'e' as row", "'f' as features")
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_near_copies):
        kept = stage(spark, documents, sf001)
        assert kept.columns == documents.columns
        assert 0 < kept.count() == kept.join(documents, documents.columns[:1]).count()
        assert {tuple(r) for r in kept.select("score", "prediction", "row_number", "document", "row", "features").distinct().collect()} == {tuple("abcdef")}
