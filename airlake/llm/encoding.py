"""Tokenizers as Spark tasks use them: token counts and token ids of whole
texts, faster than encoding every text from scratch.

Strings of special tokens inside a text get the library's default treatment
(they become their own token); none are added.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Sequence

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks already use every core

import numpy as np

GPT_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordCounts:
    """Token counts by a tokenizer that drops white space.

    No token of such a tokenizer reaches across a space, so a text has as many
    tokens as its pieces between spaces have together.  Each piece is encoded
    the first time it is seen.  At most ``max_pieces`` are remembered; then
    memory starts afresh.
    """

    def __init__(self, path: str, max_pieces: int = 1_000_000):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._max = max_pieces
        self._sizes: dict[str, int] = {}

    def counts(self, texts: Sequence[str]) -> list[int]:
        sizes, pieces = self._sizes, [text.split(" ") for text in texts]
        new = list(set().union(*pieces).difference(sizes))
        if len(sizes) + len(new) > self._max:
            sizes.clear()
            new = list(set().union(*pieces))
        encoded = self._tokenizer.encode_batch_fast(new, add_special_tokens=False)
        sizes.update(zip(new, map(len, encoded)))
        return [sum(map(sizes.__getitem__, own)) for own in pieces]


class ByteLevelIds:
    """Token ids by a byte-level BPE file of the ``tokenizers`` library.

    Its vocabulary orders merges by id, so ``tiktoken`` gives the same ids
    several times faster.  The two libraries carry different versions of the
    Unicode tables, so texts beyond the Latin blocks and common punctuation
    go through ``tokenizers`` itself.  So do texts with a million blanks in a
    row or more, which ``tiktoken`` can't split.
    """

    _OTHER = re.compile("[^\x00-ɏ‐-‧‰-⁞€]")

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        byte_of = _bytes_by_letter()
        ranks = {bytes(byte_of[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
        self._fast = tiktoken.Encoding("byte-level", pat_str=GPT_SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text: str) -> np.ndarray:
        """The text's ids as unsigned 32-bit numbers."""
        if not self._OTHER.search(text):
            try:
                return self._fast.encode_to_numpy(text, allowed_special="all")
            except ValueError:  # its pattern ran out of stack
                pass
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)


def _bytes_by_letter() -> dict[str, int]:
    """Byte-level vocabularies write each byte as a printable letter: Latin-1's
    printable ones stand for themselves, the others follow from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
