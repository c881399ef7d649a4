import json

import pytest

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventide import schemas
from eventide.functions.codec import decode
from eventide.sources.seed import load_seed
from tests import brute

FAST = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))

seed_text = st.one_of(
    st.none(),
    st.from_regex(r"\A *[+-]?[0-9]{1,12} *\Z"),
    st.from_regex(r"\A *[0-9]{4}-[0-9]{2}-[0-9]{2} *\Z"),
    st.sampled_from(["", " ", "n/a", "1e3", "1.5", "--1", "+", "2020/01/05", "2020-02-30", "2020-1-5", "0x10"]),
)


@FAST
@given(st.lists(st.tuples(seed_text, seed_text, seed_text), min_size=1, max_size=200))
def test_seed_parsing_matches_the_rules(spark, lines):
    rows = [(i, a, b, c) for i, (a, b, c) in enumerate(lines)]
    got = {r["line_no"]: tuple(r)[1:] for r in load_seed(spark.createDataFrame(rows, schemas.SEED_LINES)).collect()}
    want = {i: (brute.parse_int(a), brute.parse_int(b), brute.parse_date(c)) for i, a, b, c in rows}
    assert got == want


field_value = st.one_of(
    st.none(), st.booleans(),
    st.integers(min_value=-(2**40), max_value=2**40),
    st.decimals(min_value=-(10**9), max_value=10**9, places=3, allow_nan=False, allow_infinity=False),
    st.sampled_from(["29.00", "7", " 3", "abc", "", "2026-06-01T10:00:00.123456+02:00", "2026-06-01T10:00:00Z",
                     "2026-06-01T10:00:00", "junk", "59.985", "-1.005", "123456789.5"]),
    st.text(max_size=8),
    st.lists(st.integers(), max_size=2),
)
# A STRING field holding a non-integer number is the one case kept apart; see the known-gap test below.
string_field_value = st.one_of(
    st.none(), st.booleans(), st.integers(min_value=-(2**40), max_value=2**40), st.text(max_size=8),
    st.sampled_from(["29.00", "", " x "]), st.lists(st.integers(), max_size=2),
)
payload = st.one_of(
    st.fixed_dictionaries({}, optional={
        "sale_id": string_field_value, "user_id": field_value, "product_id": field_value,
        "amount": field_value, "timestamp": field_value, "Amount": field_value, "x": field_value,
    }),
    st.sampled_from(["not json", "", "[1, 2]", '{"sale_id": "a"', "null", "3"]),
)


def _to_text(p):
    if isinstance(p, str):
        return p
    return "{" + ", ".join(f"{json.dumps(k)}: {_json_value(v)}" for k, v in p.items()) + "}"


def _json_value(v):
    if hasattr(v, "as_tuple"):
        return str(v)
    return json.dumps(v)


@FAST
@given(st.lists(payload, min_size=1, max_size=200))
def test_decoding_matches_the_rules(spark, payloads):
    # Payloads made up for the test, mixing well-formed, mistyped and malformed messages.
    texts = [_to_text(p) for p in payloads]
    rows = [(t.encode(), "sales", 0, i) for i, t in enumerate(texts)]
    msgs = spark.createDataFrame(rows, "value BINARY, topic STRING, partition INT, offset BIGINT")
    got = {r["kafka_offset"]: tuple(r[n] for n, _ in brute.SALES)
           for r in decode(msgs, schemas.SALES, with_position=True).collect()}
    for i, t in enumerate(texts):
        want = brute.decode(t.encode(), brute.SALES)
        assert got[i] == tuple(want[n] for n, _ in brute.SALES), t


@pytest.mark.xfail(strict=True, reason="from_json writes a non-integer JSON number in a STRING field "
                                       "through a double, so 0.000 becomes 0.0")
def test_known_gap_number_text_in_a_string_field(spark):
    # A payload made up for the test.
    msgs = spark.createDataFrame([(b'{"sale_id": 0.000}', "sales", 0, 0)],
                                 "value BINARY, topic STRING, partition INT, offset BIGINT")
    assert decode(msgs, schemas.SALES).first()["sale_id"] == "0.000"
