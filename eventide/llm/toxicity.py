"""Scores texts for toxicity with gradient-boosted trees over dense features and an isotonic calibration.

Insults differ by language and invent new endings, so the lexicon is learned: from one part of the labelled rows come the
words and word beginnings that toxic texts use and clean ones do not. Another part trains the trees on densities of the
two lexicons, how near second-person words stand to lexicon words, and rates of capitals, punctuation and obfuscated
spelling. A third part calibrates the trees' output to probabilities.

Rows: a null text is an empty text; empty texts are scored like all others. Very long texts are read whole. Repeated rows
get equal scores. Labels that are null, or whose text is missing, are not used. With no labelled rows of either
class every score is the share of toxic labels, or 0. Other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled rows used for training, at most; taken by a hash of the id.
SAMPLE_ROWS = 16_000
#: Word beginnings of these lengths join the lexicon.
STEMS = (4, 5, 6)
#: A lexicon entry occurs in so many toxic texts of the sample at least, and in clean ones at most at this odds.
LEAST_TEXTS = 5
CLEAN_SHARE = 0.05
#: Insults the lexicon starts with; few labelled rows teach it little else.
INSULTS = frozenset(
    "idiot idiots moron morons stupid dumb loser losers pathetic worthless disgusting scum trash garbage clown imbecile jerk "
    "dumm dummkopf trottel versager abschaum arschloch widerlich connard imbécile débile ordure minable "
    "idiota estúpido estúpida imbécil asqueroso basura".split()
)
_SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre usted tú ti tus vos".split())
_PLAIN = str.maketrans("013457@$", "oieastas", "'’!*.-")
_MIXED = re.compile(r"[a-zA-Z][0134578@$!*]+[a-zA-Z]")
_SPACED = re.compile(r"\b(?:\w[ .\-*_]){3,}\w\b")
_REPEATED = re.compile(r"(\w)\1\1")
_CAPITALS = re.compile(r"[A-ZÀ-ÖØ-Þ]")
FEATURES = tuple(
    f"toxicity_{name}"  # apart from the columns of documents
    for name in (
        "words", "word_hits", "word_share", "stem_hits", "stem_share", "near_person", "person", "capitals", "marks", "punctuation",
        "obfuscated",
    )
)


def _words(text: str) -> list[str]:
    """Lower-case words without surrounding marks; digits and signs inside a word are read as the letters they replace."""
    words = text.lower().split()
    return [w if w.isalpha() else w.strip(".,;:!?\"'()[]|").translate(_PLAIN) for w in words]


def _terms(words: set[str]) -> set[str]:
    """Words, and their beginnings marked with a star."""
    return words | {w[:n] + "*" for w in words for n in STEMS if len(w) > n}


def learn_lexicon(texts: DataFrame) -> frozenset[str]:
    """Terms that mark toxic texts among ``texts`` (text, toxic)."""

    def count(only: frozenset[str] | None):
        def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            found = Counter()
            for batch in batches:
                for text in batch["text"]:
                    terms = _terms(set(_words(text or "")))
                    found.update(terms if only is None else terms & only)
            yield pd.DataFrame(found.items(), columns=["term", "n"])

        return counts

    def frequencies(part: DataFrame, only: frozenset[str] | None, least: int) -> dict[str, int]:
        found = part.select("text").mapInPandas(count(only), "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))
        return {r["term"]: r["n"] for r in found.where(F.col("n") >= least).toLocalIterator()}

    toxic = frequencies(texts.where("toxic = 1"), None, LEAST_TEXTS)
    clean = frequencies(texts.where("toxic = 0"), frozenset(toxic), 1)
    return INSULTS | {t for t, n in toxic.items() if clean.get(t, 0) <= CLEAN_SHARE * n}


def features(text: str | None, lexicon: frozenset[str]) -> tuple[float, ...]:
    """The values of ``FEATURES`` for one text."""
    text = text or ""
    words = _words(text)
    distinct = set(words)
    listed = distinct & lexicon
    stems = {w for w in distinct if any(w[:n] + "*" in lexicon for n in STEMS if len(w) > n)}
    marked, people = listed | stems, distinct & _SECOND_PERSON
    near = hits = stem_hits = persons = 0
    if marked or people:
        last_hit = last_person = -100
        for k, w in enumerate(words):
            if w in marked:
                hits += w in listed
                stem_hits += w in stems
                last_hit = k
                near += k - last_person <= 5
            if w in people:
                persons += 1
                last_person = k
                near += k - last_hit <= 5
    n, chars = max(1, len(words)), max(1, len(text))
    obfuscated = len(_MIXED.findall(text)) + len(_SPACED.findall(text)) + len(_REPEATED.findall(text))
    marks, capitals = text.count("!") + text.count("?"), len(_CAPITALS.findall(text))
    punctuation = sum(map(text.count, ".,;:|"))
    return (
        float(len(words)), float(hits), hits / n, float(stem_hits), stem_hits / n, near / n, persons / n,
        capitals / chars, marks / chars, punctuation / chars, obfuscated / n,
    )


def add_features(documents: DataFrame, lexicon: frozenset[str], keep: list[str]) -> DataFrame:
    """``document``, a struct of the columns ``keep`` of ``documents``, and the features of its text.

    Only the text goes to Python and only the features come back; in a struct, the kept columns may have any names.
    """

    @F.pandas_udf(", ".join(f"{f} double" for f in FEATURES))
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(np.array([features(t, lexicon) for t in texts]).reshape(-1, len(FEATURES)), columns=list(FEATURES))

    return documents.select(F.struct(*keep).alias("document"), measure("text").alias("measured")).select("document", "measured.*")


class ToxicityModel:
    """A lexicon, trees over the features and the calibration of their margin."""

    def __init__(self, labelled: DataFrame):
        """Train on ``labelled`` (doc_id, text, toxic), at most ``SAMPLE_ROWS`` of its rows."""
        self._gather = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        rows = labelled.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic", "text")
        total = rows.count()
        part = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
        rows = rows.withColumn("part", part * total / SAMPLE_ROWS if total > SAMPLE_ROWS else part).where("part < 1")
        rows = rows.withColumn("label", F.col("toxic").cast("double"))
        self.lexicon = learn_lexicon(rows.where("part < 0.4"))
        measured = add_features(rows.where("part >= 0.4"), self.lexicon, ["part", "label"])
        measured = measured.select("document.*", *FEATURES).persist()
        try:
            train, check = measured.where("part < 0.85"), measured.where("part >= 0.85")
            self.base = measured.agg(F.avg("label")).first()[0] or 0.0
            self.trees = self.calibration = None
            if {r[0] for r in train.select("label").distinct().collect()} == {0.0, 1.0}:
                self.trees = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, seed=1).fit(self._gather.transform(train))
                self.calibration = IsotonicRegression(featuresCol="margin").fit(self._margins(check))
        finally:
            measured.unpersist()

    def _margins(self, measured: DataFrame) -> DataFrame:
        """``measured`` with the weighted vote of the trees."""
        scored = self.trees.transform(self._gather.transform(measured))
        return scored.withColumn("margin", vector_to_array("rawPrediction")[1]).drop("prediction", "features")

    def score(self, documents: DataFrame, keep: list[str]) -> DataFrame:
        """``document``, a struct of the columns ``keep``, with ``score``, the probability from 0 to 1 that the text is toxic."""
        measured = add_features(documents, self.lexicon, keep)
        if self.trees is None:
            return measured.select("document", F.lit(float(self.base)).alias("score"))
        scored = self.calibration.transform(self._margins(measured))
        # The margin breaks ties of the calibration's steps, so equal probabilities stay ordered.
        fine = 0.98 * F.col("prediction") + 0.02 / (1 + F.exp(-2 * F.col("margin")))
        return scored.select("document", fine.alias("score"))
