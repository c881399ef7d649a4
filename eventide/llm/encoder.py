"""Exact ids of a byte-level tokenizer file, fast enough for a whole corpus.

The file (vocabulary and merges as JSON) is the one the ``tokenizers`` library reads. That library keeps character
offsets for every token, which costs several times the encoding itself, so the ids are computed by ``tiktoken``
from the same vocabulary; tests hold them equal.
"""

from __future__ import annotations

import functools
import json
import os

import numpy as np

#: How byte-level tokenizers split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one the variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {chr(b): b for b in (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))}
    hidden = sorted(set(range(256)) - set(shown.values()))
    return shown | {chr(256 + k): b for k, b in enumerate(hidden)}


class TextEncoder:
    """Encodes whole texts; a null text counts as empty."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            content = json.load(f)
        alphabet = byte_alphabet()
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        ranks = {bytes(map(alphabet.__getitem__, t)): i for t, i in content["model"]["vocab"].items() if t not in special}
        #: The bytes that each id stands for.
        self.token_bytes = {i: token for token, i in ranks.items()}
        self._bpe = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of ``text`` as unsigned 32-bit integers; the text of a special token gives its id."""
        return self._bpe.encode_to_numpy(text or "", allowed_special="all")

    def encode_plain(self, text: str) -> np.ndarray:
        """As ``encode``, but the texts of special tokens are texts like any other."""
        return self._bpe.encode_to_numpy(text, disallowed_special=())


@functools.lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder per Python worker, so that tasks do not read the file again."""
    return TextEncoder(path)
