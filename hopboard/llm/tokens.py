"""Token ids of texts by a byte-level BPE vocabulary in a ``tokenizers`` JSON file."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How byte-level BPE vocabularies of this family split a text before merging.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_signs() -> dict[str, int]:
    """The sign that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BpeTokenizer:
    """Encodes with tiktoken's merger, several times faster on words seen once, to the ids ``tokenizers`` gives.

    That holds for vocabularies numbered in merge order, which is checked.
    Texts that tiktoken refuses (endless runs without a break) go to
    ``tokenizers`` itself.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        signs, special = _byte_signs(), {t["content"]: t["id"] for t in model["added_tokens"]}
        vocabulary = model["model"]["vocab"]
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["model"]["merges"]]
        numbers = [vocabulary[m] for m in merged]
        if model["pre_tokenizer"]["type"] != "ByteLevel" or numbers != sorted(numbers):
            raise ValueError(f"{path}: not a byte-level BPE vocabulary numbered in merge order")
        ranks = {bytes(signs[c] for c in word): i for word, i in vocabulary.items() if word not in special}
        self._fast = tiktoken.Encoding("bpe", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self._plain = Tokenizer.from_file(path)

    def encode(self, text: str) -> np.ndarray:
        try:
            ids = self._fast.encode(text, allowed_special="all")
        except BaseException as error:  # the regex engine's limits surface as a panic outside Exception
            if isinstance(error, (KeyboardInterrupt, SystemExit)):
                raise
            ids = self._plain.encode(text, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4")


@lru_cache(maxsize=2)
def tokenizer(path: str) -> BpeTokenizer:
    """The tokenizer of a file, loaded once per Python worker."""
    return BpeTokenizer(path)
