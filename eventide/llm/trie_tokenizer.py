"""Encodes and decodes texts with a lower-casing word-end BPE vocabulary, computing shared word beginnings once.

The distinct words of a batch are walked as a trie, depth first: in sorted order each word keeps the states of the
beginning it shares with the word before. The state of a position is the last token of the encoding up to there.
It is the one token that ends there and can follow the last token at its own start, and the states alone give back
the whole encoding. Two tokens can follow each other when no merge joins them across their border earlier than
the merges that complete them.

Rows: a null text is an empty one and has no tokens. Repeated rows and ids are encoded as they come, a null id stays
null. Other columns are ignored.
"""

from __future__ import annotations

import functools
import json
import math
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.encoder import byte_alphabet

REMEMBERED_PIECES = 500_000
LONGEST_REMEMBERED = 32
CHARS_PER_FRAME = 4_000_000
#: Python also splits at these control characters, which are ordinary characters for the vocabulary.
_CONTROLS = re.compile("[\x1c-\x1f]")
_SPACES = re.compile(r"[^\S\x1c-\x1f]+")


class TrieTokenizer:
    """A vocabulary with merges; ``encode`` gives what the ``tokenizers`` library gives for the same file."""

    def __init__(self, path: str):
        import regex

        with open(path, encoding="utf-8") as f:
            content = json.load(f)
        model, self._end = content["model"], content["model"]["end_of_word_suffix"]
        self._special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self._special_pattern = re.compile("(" + "|".join(map(re.escape, self._special)) + ")")
        pattern = next(p["pattern"]["Regex"] for p in content["pre_tokenizer"]["pretokenizers"] if "pattern" in p)
        self._split = regex.compile(pattern).findall
        self._shown = {b: c for c, b in byte_alphabet().items()}
        self.ids = {token: str(i) for token, i in (model["vocab"] | self._special).items()}
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        #: Per token the tokens at its left and right edge while it is merged, each with the rank that ends it.
        self._left, self._right = {}, {}
        for token in self.ids:
            if len(token.removesuffix(self._end)) == 1:
                self._left[token] = self._right[token] = ((token, math.inf),)
        for (a, b), rank in self._ranks.items():
            if a in self._left and b in self._left and self._first_join(a, b) == (a, b):
                self._left[a + b] = (*self._left[a][:-1], (a, rank), (a + b, math.inf))
                self._right[a + b] = (*self._right[b][:-1], (b, rank), (a + b, math.inf))
        self._beginnings = {t[:n] for t in self._left for n in range(1, len(t) + 1)}
        self._follows: dict[tuple[str, str], bool] = {}
        self._path = path
        #: Characters that Python and the library normalise alike whatever stands beside them.
        self._common: set[str] = set()
        #: Per piece of text between white space its ids and its tokens, joined by spaces.
        self._ids_of: dict[str, str] = {}
        self._tokens_of: dict[str, str] = {}

    def _first_join(self, a: str, b: str) -> tuple[str, str] | None:
        """The first two tokens that a merge joins across the border of ``a`` and ``b``; None if it never happens."""
        right, left, i, j = self._right[a], self._left[b], 0, 0
        while True:
            (x, x_ends), (y, y_ends) = right[i], left[j]
            rank = self._ranks.get((x, y), math.inf)
            if rank < x_ends and rank <= y_ends:
                return x, y
            if x_ends == y_ends == math.inf:
                return None
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1

    def _can_follow(self, a: str, b: str) -> bool:
        known = self._follows.get((a, b))
        if known is None:
            if len(self._follows) >= 2 * REMEMBERED_PIECES:
                self._follows.clear()
            known = self._follows[a, b] = self._first_join(a, b) is None
        return known

    def _last_token(self, word: str, start: int, end: int, states: list[str], suffix: str = "") -> str:
        """The last token of the encoding of ``word[:end]`` and ``suffix``; none begins before ``start``."""
        tokens, follows = self._left, self._follows
        while True:
            token = word[start:end] + suffix
            if token in tokens:
                if not start:
                    return token
                known = follows.get((states[start], token))
                if known or known is None and self._can_follow(states[start], token):
                    return token
            start += 1

    def encode_words(self, words: Iterable[str]) -> dict[str, list[str]]:
        """The tokens of each word; words are given in the characters of the byte alphabet.

        ``states`` has the last token before each position of the current word, ``starts`` where the longest
        beginning of a token that ends there starts.
        """
        encoded, states, starts, before, beginnings = {}, [""], [0], "", self._beginnings
        for word in sorted(words):
            shared = len(os.path.commonprefix((word, before))) + 1
            del states[shared:], starts[shared:]
            start = starts[-1]
            for end in range(len(states), len(word)):
                while word[start:end] not in beginnings:
                    start += 1
                starts.append(start)
                states.append(self._last_token(word, start, end, states))
            token = self._last_token(word, start, len(word), states, self._end)
            tokens, end = [token], len(word) + len(self._end) - len(token)
            while end:
                tokens.append(states[end])
                end -= len(states[end])
            encoded[word], before = tokens[::-1], word
        return encoded

    @functools.cached_property
    def _library(self):
        """The library's own rules, for pieces with characters on which Unicode versions differ or marks that combine."""
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self._path)

    def _is_common(self, piece: str) -> bool:
        if not self._common.issuperset(piece):
            self._common.update(c for c in piece if unicodedata.category(c) != "Cn" and not unicodedata.combining(c))
        return self._common.issuperset(piece)

    def _words(self, piece: str) -> list[str]:
        """The words of a piece without white space, in the byte alphabet; special tokens stay as they are."""
        words = []
        for part in self._special_pattern.split(piece) if "<|" in piece else [piece]:
            if part in self._special:
                words.append(part)
            elif part.isascii() and part.isprintable():
                words += self._split(part.lower())
            elif not self._is_common(part):
                normal = self._library.normalizer.normalize_str(part)
                words += [w for w, _ in self._library.pre_tokenizer.pre_tokenize_str(normal)]
            else:
                lower = "".join(map(str.lower, unicodedata.normalize("NFC", part)))  # each character on its own
                words += ["".join(map(self._shown.__getitem__, w.encode())) for w in self._split(lower)]
        return words

    def encode(self, texts: list[str]) -> Iterator[tuple[str, str, int]]:
        """For each text its ids in decimal, its decoded text, both joined by spaces, and the number of tokens."""
        split = [_SPACES.split(t) if _CONTROLS.search(t) else t.split() for t in texts]
        ids, decoded = self._ids_of, self._tokens_of
        if len(ids) >= REMEMBERED_PIECES:
            ids.clear()
            decoded.clear()
        words = {piece: self._words(piece) for piece in set().union(*split).difference(ids)}
        tokens = self.encode_words({w for ws in words.values() for w in ws}.difference(self._special, [""]))
        tokens |= {special: [special] for special in self._special}
        for piece, parts in words.items():
            found = tokens[parts[0]] if len(parts) == 1 else [t for w in parts for t in tokens[w]]
            ids[piece] = " ".join(map(self.ids.__getitem__, found))
            decoded[piece] = " ".join(found)
        for pieces in split:
            # A piece can be without tokens, at the ends of some texts.
            line = " ".join(filter(None, map(ids.__getitem__, pieces)))
            yield line, " ".join(filter(None, map(decoded.__getitem__, pieces))), line.count(" ") + bool(line)
        for piece in words:
            if len(piece) > LONGEST_REMEMBERED:
                del ids[piece], decoded[piece]


@functools.lru_cache(maxsize=2)
def trie_tokenizer(path: str) -> TrieTokenizer:
    """One tokenizer per Python worker."""
    return TrieTokenizer(path)


def encode_documents(documents: DataFrame, path: str) -> DataFrame:
    """Each document's ids and the text they decode to: doc_id, n_tokens, ids (decimal, joined by spaces), decoded."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = trie_tokenizer(path)
        for batch in batches:
            batch["text"] = batch["text"].fillna("")
            frames = batch["text"].str.len().cumsum() // CHARS_PER_FRAME
            for _, frame in batch.groupby(frames, sort=False):
                ids, decoded, sizes = zip(*tokenizer.encode(list(frame["text"])), strict=True)
                yield pd.DataFrame({"doc_id": frame["doc_id"].to_numpy(), "n_tokens": sizes, "ids": ids, "decoded": decoded})

    # Ids travel as text, because pandas has no plain column of integers with nulls.
    return (
        documents.select(F.col("doc_id").cast("string"), "text")
        .mapInPandas(encode, "doc_id string, n_tokens long, ids string, decoded string")
        .withColumn("doc_id", F.col("doc_id").cast("long"))
    )
