"""Token ids of a byte-level BPE tokenizer."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken

from gaugeflow.llm.chunks import KnownWords

#: How byte-level BPE splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes follow from U+0100 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def load_encoder(tokenizer: str) -> KnownWords:
    """The encoder that a tokenizer's JSON text describes.

    Special tokens written in a text get their own ids, as when the tokenizer reads it.
    """
    content = json.loads(tokenizer)
    byte = byte_of_character()
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    length = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
    length[[*ranks.values()]] = [*map(len, ranks)]
    length[[*special.values()]] = [len(token.encode()) for token in special]

    @lru_cache(maxsize=1)
    def slower_encoder():
        from tokenizers import Tokenizer  # takes memory that few workers need

        return Tokenizer.from_str(tokenizer)

    def encode_text(text: str) -> bytes:
        try:
            ids = encoding.encode(text, allowed_special="all")
        except ValueError:  # white space too long for the faster encoder's pattern
            ids = slower_encoder().encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def encode_words(words: list[str]) -> list[bytes]:
        joined = "".join([" " + word for word in words])
        ids = encode_text(joined)
        ends = np.cumsum(length[np.frombuffer(ids, "<u4")])
        cuts = np.searchsorted(ends, np.cumsum([len(word.encode()) + 1 for word in words]), side="left") + 1
        starts = [0, *cuts[:-1]]
        return [ids[4 * a:4 * b] for a, b in zip(starts, cuts, strict=True)] if words else []

    return KnownWords(encode_words, encode_text)
