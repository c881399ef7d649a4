"""Finds personal data in texts with fixed patterns and a semi-Markov conditional random field.

The patterns find e-mail addresses, IP addresses, payment cards and phone numbers exactly as they are defined. The field
adds what has no fixed form, such as passwords, access keys and tokens, and what is written otherwise: phone numbers without
a country code, cards with dots, addresses with letters beyond ASCII and IPv6 addresses. It scores whole candidate segments by features of
the segment and the words before it, and chooses boundaries and kinds together by dynamic programming over segments
of at most ``LONGEST`` tokens. A token without a digit, an at sign or a long run of capitals can only be in a span if the word
before it names a password, secret or token. So only the surroundings of such tokens and words are decoded.

Rows: a null text is an empty text and has no spans. Texts are read whole. Repeated rows give equal results. Other columns
are kept by :func:`redact` and ignored by :func:`find_spans`.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "secret")
LONGEST = 5
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_HOST = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: A match starts where its digits do: if none starts there, none starts further inside them.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_GROUP = re.compile(r"[0-9]+")
_DIGIT = re.compile(r"[0-9]")
_TELLING = re.compile(r"[0-9@]|[A-Z]{14}")
_IPV6 = re.compile(r"(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?=.*::)(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}")
_TOKEN = re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])|[^\s=:\"'`<>,;]+|[=:]")
#: Words that name a secret, which may then have letters only, and what stands there instead of one in code and manuals.
_SECRET_NAME = re.compile(r"passwor[dt]|passwd|passphrase|pwd|secret|token|api[_-]?key|contraseña", re.I)
_NO_SECRET = re.compile(r"none|null|nil|true|false|str|string|text|bytes|required|optional|[^\W\d][\w.]*\(.*|\W*", re.I)
#: What any of these words has in lower case; a quick search for them spares most texts the slow one.
_NAME_PARTS = ("passw", "passphrase", "pwd", "secret", "token", "api", "contraseña")
_CUES = {
    "secret": re.compile(rf"[\w.-]*(?:{_SECRET_NAME.pattern})|pass(?:word|wd|phrase)?|pwd|secret|token|api[_-]?key|key|credentials?|auth\w*|bearer", re.I),
    "phone": re.compile(r"phone|tel|telefon|téléphone|teléfono|mobile|call|fax", re.I),
    "card": re.compile(r"card|visa|mastercard|karte|carte|tarjeta", re.I),
    "ip": re.compile(r"ip|host|server|address", re.I),
    "email": re.compile(r"e?-?mail|contact|correo", re.I),
}
_BREAKS = frozenset(" \t\n\r=\"'`<>,;")
#: Characters of context that a decoded stretch has on each side of a telling one.
_MARGIN = 60


def luhn(digits: str) -> bool:
    """Whether a number passes the check-digit rule of payment cards."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """The matches of ``_EMAIL`` from left to right, found from their at signs in time that grows with the text."""
    free, sign = 0, text.find("@")
    while sign >= 0:
        start = free + len(text[free:sign].rstrip(_LOCAL_PART))
        host = _HOST.match(text, sign + 1) if start < sign else None
        if host:
            yield start, host.end()
        free = host.end() if host else sign + 1
        sign = text.find("@", free)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of what the fixed patterns find, by kind and then start."""
    spans = [(0, *span) for span in _emails(text)]
    if _DIGIT.search(text):
        spans += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
        spans += [(2, *m.span()) for m in _CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
        if "+" in text:
            spans += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return spans


def _segment_features(segment: str, before: list[str], length: int) -> list[str]:
    """What a whole candidate segment and the three tokens before it show."""
    digits, letters = sum(map(str.isdigit, segment)), sum(map(str.isalpha, segment))
    plain = len(segment) - digits - letters
    found = [f"tokens={length}"]
    if letters == 0 and digits:
        groups = _GROUP.findall(segment)
        found += [f"number={min(20, digits) // 4}", f"groups={','.join(str(min(6, len(g))) for g in groups)}"]
        found.append(f"between={''.join(sorted(set(_GROUP.sub('', segment.rstrip('.!?')))))}")
        if 9 <= digits <= 12 and groups[0][0] == "0":
            found.append("area-code")
        if segment[0] == "(" and ")" in segment[2:7] and 9 <= digits <= 12:
            found.append("area-in-brackets")
    if digits and letters >= 2 and " " not in segment:
        changes = sum(a.isdigit() != b.isdigit() for a, b in zip(segment, segment[1:], strict=False))
        found.append(f"mixed={min(24, len(segment)) // 8},{min(3, changes // 3)}")
        if len(segment) >= 12 and plain <= 2:
            found.append("key-like")
    if len(segment) >= 14 and segment.isalnum() and segment.isupper():
        found.append("capital-key")
    if segment.startswith("+"):
        found.append("plus")
    if _EMAIL.fullmatch(segment):
        found.append("email-form")
    name, at, host = segment.partition("@")
    if at:
        found.append(f"at={bool(name)},{'.' in host.rstrip('.')}")
    if _IP.fullmatch(segment):
        found.append("ip-form" if all(int(p[-4:]) <= 255 for p in segment.split(".")) else "beyond-ip")
    if ":" in segment and _IPV6.fullmatch(segment):
        found.append("ipv6-form")
    if 13 <= digits <= 19 and not letters and luhn(_digits(segment)):
        found.append("card-form")
    assigned = bool(before) and before[-1] in "=:"
    words = [w for w in before if w not in "=:"]
    for kind, cue in _CUES.items():
        if words and cue.fullmatch(words[-1]):
            found.append(f"{kind}-cue" + ",assigned" * assigned)
    if not _TELLING.search(segment):
        named = words and _SECRET_NAME.search(words[-1]) and _CUES["secret"].fullmatch(words[-1])
        found.append(f"letters-only{',assigned' * assigned}" if named and not _NO_SECRET.fullmatch(segment) else "plain")
    return found


class SpanField:
    """A semi-Markov conditional random field; label 0 is outside, the others are ``KINDS`` in order."""

    def __init__(self):
        self.weights: dict[str, np.ndarray] = {}
        self.follows = np.zeros((len(KINDS) + 1, len(KINDS) + 1))

    def _segments(self, text: str, tokens: list[tuple[int, int]]) -> list[list[tuple[int, list[str]]]]:
        """Per end the candidate segments: their length in tokens and features. Length 1 may also be outside."""
        strings = [text[a:b] for a, b in tokens]
        found = []
        for end in range(1, len(tokens) + 1):
            found.append([])
            for n in range(1, min(LONGEST, end) + 1):
                segment = text[tokens[end - n][0] : tokens[end - 1][1]]
                ends = strings[end - n], strings[end - 1]
                if n == 1 or all(map(_TELLING.search, ends)):
                    found[-1].append((n, _segment_features(segment, strings[max(0, end - n - 3) : end - n], n)))
        return found

    def _score(self, n: int, shown: list[str]) -> np.ndarray:
        """The score of each label for a segment. Several tokens, or none that tells anything, limit the labels."""
        score = np.zeros(len(KINDS) + 1)
        if "plain" in shown:
            score[1:] = -np.inf
            return score
        for f in shown:
            if f in self.weights:
                score = score + self.weights[f]
        if n > 1:
            score[0] = -np.inf
        return score

    def decode(self, text: str, tokens: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
        """The best labelling of the tokens as (kind, start, end) of its spans."""
        best, back = [np.r_[0.0, np.full(len(KINDS), -np.inf)]], []
        for end, segments in enumerate(self._segments(text, tokens), 1):
            score, origin = np.full(len(KINDS) + 1, -np.inf), [None] * (len(KINDS) + 1)
            for n, shown in segments:
                paths = best[end - n][:, None] + self.follows
                label_scores = paths.max(axis=0) + self._score(n, shown)
                for label in np.flatnonzero(label_scores > score):
                    score[label], origin[label] = label_scores[label], (n, int(paths[:, label].argmax()))
            best.append(score)
            back.append(origin)
        spans, end, label = [], len(tokens), int(best[-1].argmax())
        while end:
            n, previous = back[end - 1][label]
            if label:
                spans.append((label - 1, tokens[end - n][0], tokens[end - 1][1]))
            end, label = end - n, previous
        return spans[::-1]

    def fit(self, examples: list[tuple[str, list[tuple[int, int, int]]]], epochs: int = 12, rate: float = 0.3) -> SpanField:
        """Raise the likelihood of the given spans by stochastic gradient steps."""
        prepared = []
        for text, spans in examples:
            tokens = [m.span() for m in _TOKEN.finditer(text)]
            segments = self._segments(text, tokens)
            starts, ends = {a: k for k, (a, _) in enumerate(tokens)}, {b: k + 1 for k, (_, b) in enumerate(tokens)}
            gold = {(starts[a], ends[b]): kind + 1 for kind, a, b in spans}
            inside = {k for a, b in gold for k in range(a, b)}
            gold |= {(k, k + 1): 0 for k in range(len(tokens)) if k not in inside}
            prepared.append((segments, gold))
            for f in {f for s in segments for _, shown in s for f in shown} - self.weights.keys():
                self.weights[f] = np.zeros(len(KINDS) + 1)
        for epoch in range(epochs):
            for segments, gold in prepared:
                self._step(segments, gold, rate / (1 + epoch / 4))
        return self

    def _step(self, segments: list[list[tuple[int, list[str]]]], gold: dict[tuple[int, int], int], rate: float) -> None:
        labels = len(KINDS) + 1
        scores = {(end - n, end): self._score(n, shown) for end, s in enumerate(segments, 1) for n, shown in s}
        shown_in = {(end - n, end): shown for end, s in enumerate(segments, 1) for n, shown in s}
        size = len(segments)
        forward = np.full((size + 1, labels), -np.inf)
        backward = np.full((size + 1, labels), -np.inf)
        forward[0, 0], backward[size] = 0, 0
        for (a, b), score in sorted(scores.items(), key=lambda x: x[0][1]):
            forward[b] = np.logaddexp(forward[b], np.logaddexp.reduce(forward[a][:, None] + self.follows, axis=0) + score)
        for (a, b), score in sorted(scores.items(), key=lambda x: -x[0][0]):
            backward[a] = np.logaddexp(backward[a], np.logaddexp.reduce(self.follows + score + backward[b], axis=1))
        total = np.logaddexp.reduce(forward[size])
        moves = np.zeros_like(self.follows)
        for (a, b), score in scores.items():
            chances = np.exp(forward[a][:, None] + self.follows + score + backward[b] - total)
            step = -chances.sum(axis=0)
            moves -= chances
            if (a, b) in gold:
                step[gold[a, b]] += 1
            for f in shown_in[a, b]:
                self.weights[f] += rate * step
        before = 0
        for span in sorted(gold):
            moves[before, gold[span]] += 1
            before = gold[span]
        self.follows += rate * moves


def training_examples(count: int = 1_000, seed: int = 5) -> list[tuple[str, list[tuple[int, int, int]]]]:
    """Made-up short texts with the spans in them, to train the field: no real person's data."""
    draw = random.Random(seed)

    def some(alphabet: str, low: int, high: int) -> str:
        return "".join(draw.choices(alphabet, k=draw.randint(low, high)))

    def word() -> str:
        return some("abcdefghijklmnoprstuvwz", 2, 9)

    def card() -> str:
        digits = some("0123456789", 15, 15)
        return next(digits + c for c in "0123456789" if luhn(digits + c))

    def national() -> str:
        a, b, c = some(digit, 3, 3), some(digit, 3, 3), some(digit, 4, 4)
        pairs = " ".join(some(digit, 2, 2) for _ in range(4))
        return draw.choice([
            f"({a}) {b}-{c}", f"({a}) {b} {c}", f"({a}){b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"{a} {b} {c}", f"0{draw.randint(1, 9)} {pairs}",
            f"0{a}{draw.choice(' /-')}{some(digit, 6, 8)}", f"0{a[:2]}{draw.choice(' /-')}{some(digit, 7, 8)}", f"0{a} {b} {c}",
        ])

    def ipv6() -> str:
        groups = [f"{draw.randint(0, 65535):x}" for _ in range(8)]
        return draw.choice([":".join(groups), f"2001:{groups[0]}::{draw.randint(1, 99)}", f"fe80::{':'.join(groups[:3])}:{draw.randint(1, 9)}"])

    digit, hexadecimal, capital = "0123456789", "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    made = {
        0: lambda: ("", f"{word()}{draw.choice(['', 'é', 'ü' + word(), '.' + some(digit, 1, 2)])}@{word()}{draw.choice(['', 'ö', '.' + word()])}.com"),
        1: lambda: ("", draw.choice([".".join(str(draw.randint(1, 255)) for _ in range(4)), ipv6()])),
        2: lambda: ("", draw.choice(["", "", " ", "-", "."]).join(re.findall("....", card()))),
        3: lambda: draw.choice([
            (draw.choice(["", "", "phone: ", "tel "]), f"+{draw.randint(1, 99)} ({some(digit, 3, 3)}) {some(digit, 3, 3)}-{some(digit, 4, 4)}"),
            (draw.choice(["", "", "phone: ", "call "]), national()),
            (draw.choice(["", "", "phone: ", "call "]), national()),
            (draw.choice(["phone: ", "tel ", "mobile: ", "call "]), some(digit, 10, 11)),
        ]),
        4: lambda: draw.choice([
            (f"{draw.choice(['password', 'passwd', 'secret', 'pwd'])}{draw.choice(['=', ': '])}", some(hexadecimal, 10, 24) + "7a3"),
            (f"{draw.choice(['token', 'api_key', 'secret', 'key'])} = ", some(hexadecimal, 28, 40) + "e5"),
            (f"{draw.choice(['password', 'db_password', 'secret', 'token', 'pwd'])}{draw.choice(['=', ': ', ' = '])}", word() + word()),
            ("", draw.choice(["AKIA", "ASIA"]) + some(capital, 16, 16)),
        ]),
    }
    other = [lambda: some(digit, 1, 6), lambda: f"{draw.randint(1900, 2030)}-{draw.randint(10, 12)}-{draw.randint(10, 28)}", lambda: f"{draw.randint(1, 9)}.{draw.randint(0, 9)}",
             lambda: f"{word()}{draw.randint(1, 99)}", lambda: f"{draw.randint(1, 23)}:{some('012345', 2, 2)}", lambda: f"{some(digit, 1, 3)}%", lambda: "x" + some(digit, 3, 12),
             lambda: f"{draw.randint(10, 28)}{(sign := draw.choice('./-'))}{draw.randint(10, 12)}{sign}{draw.randint(1900, 2030)}", lambda: some(digit, 8, 12),
             lambda: f"{draw.randint(1900, 2030)}{draw.choice(['-', ' ', ' - '])}{draw.randint(1900, 2030)}", lambda: " ".join(some(digit, 1, 5) for _ in range(draw.randint(2, 5))),
             lambda: f"{draw.randint(1, 999)}{(sign := draw.choice(' .,'))}{some(digit, 3, 3)}{sign}{some(digit, 3, 3)}", lambda: f"{draw.randint(10, 23)}:{some('012345', 2, 2)}:{some('012345', 2, 2)}",
             lambda: ".".join(str(draw.randint(0, 30)) for _ in range(3)), lambda: f"{draw.randint(1, 99)}.{draw.randint(0, 99)}.{draw.randint(0, 9)}.{draw.randint(256, 999)}",
             lambda: f"{some(digit, 3, 3)}-{some(digit, 2, 2)}-{some(digit, 4, 4)}", lambda: f"{some(digit, 5, 5)}-{some(digit, 4, 4)}", lambda: f"@{word()}{some(digit, 0, 2)}", lambda: f"({draw.randint(1, 2030)})",
             lambda: f"{draw.choice(['password', 'secret', 'token', 'pwd'])} {word()}",
             lambda: next(n for n in iter(lambda: some(digit, 13, 19), "") if not luhn(n)) + draw.choice(["", "", "$$$", "&"])]
    examples = []
    for _ in range(count):
        text, spans = "", []
        for _ in range(draw.randint(1, 3)):
            text += " ".join(word() for _ in range(draw.randint(1, 3))) + " "
            if draw.random() < 0.6:
                lead, value = made[kind := draw.randrange(len(KINDS))]()
                spans.append((kind, len(text) + len(lead), len(text) + len(lead) + len(value)))
                text += f"{lead}{value} "
            else:
                text += draw.choice(other)() + " "
        examples.append((text, spans))
    return examples


def train_field() -> SpanField:
    """The field trained on the made-up examples; always the same."""
    return SpanField().fit(training_examples())


def all_spans(text: str | None, field: SpanField) -> list[tuple[int, int, int, bool]]:
    """Kind, start, end and whether a fixed pattern found it, for every span, by kind and then start.

    A span of the field may hold fixed ones, as an address does whose name has letters that the pattern does not know.
    """
    text = text or ""
    telling = [m.span() for m in _TELLING.finditer(text)]
    lower = text.lower()
    if any(part in lower for part in _NAME_PARTS):
        telling = sorted(telling + [m.span() for m in _SECRET_NAME.finditer(text)])
    if not telling:
        return []
    fixed = pattern_spans(text)
    stretches: list[list[int]] = []
    for a, b in telling:
        start, end = max(0, a - _MARGIN), b + _MARGIN
        covered = stretches[-1][1] if stretches else 0
        if end <= covered:
            continue
        # A stretch holds whole tokens.
        while start > covered and text[start - 1] not in _BREAKS:
            start -= 1
        while end < len(text) and text[end] not in _BREAKS:
            end += 1
        if stretches and start <= covered:
            stretches[-1][1] = end
        else:
            stretches.append([start, end])
    spans = [(*s, True) for s in fixed]
    taken = sorted((a, b) for _, a, b in fixed)
    for start, end in stretches:
        tokens = [m.span() for m in _TOKEN.finditer(text, start, end)]
        for kind, a, b in field.decode(text, tokens) if tokens else []:
            # Only secrets may end in signs; brackets around a whole number are not part of it.
            while b > a and (text[b - 1] in ".!?)]}" if kind == len(KINDS) - 1 else not text[b - 1].isalnum()):
                b -= 1
            while b > a and kind < len(KINDS) - 1 and not (text[a].isalnum() or text[a] in "+:" or (text[a] == "(" and ")" in text[a:b])):
                a += 1
            if b > a and all(y <= a or b <= x or (a <= x and y <= b and y - x < b - a) for x, y in taken):
                spans.append((kind, a, b, False))
    return sorted(spans)


def find_spans(documents: DataFrame) -> DataFrame:
    """Personal data per document: doc_id and spans with kind, start, end (exclusive, in characters) and fixed.

    ``fixed`` spans come from the patterns, the others from the field.
    """
    field = train_field()

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [[{"kind": KINDS[k], "start": a, "end": b, "fixed": f} for k, a, b, f in all_spans(t, field)] for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": found})

    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text").mapInPandas(find, f"doc_id {kind}, spans array<struct<kind: string, start: long, end: long, fixed: boolean>>")


def redact(documents: DataFrame) -> DataFrame:
    """``documents`` with each span of its text replaced by its kind in brackets; n_chars, if there, is counted anew."""
    field = train_field()

    def replace(text: str | None) -> str | None:
        spans = sorted((a, -b, k) for k, a, b, _ in all_spans(text, field))
        parts, at = [], 0
        for a, b, k in spans:
            if a >= at:
                parts += [text[at:a], f"[{KINDS[k]}]"]
            at = max(at, -b)
        return "".join(parts) + text[at:] if spans else text

    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(replace, na_action="ignore")

    cleaned = documents.withColumn("text", F.pandas_udf(clean, "string")("text"))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in documents.columns else cleaned
