"""Byte-level BPE token ids of ordinary text."""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Callable
from functools import partial

import tiktoken

#: How the vocabulary's training split text.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: White space that would exhaust the look-ahead of ``SPLIT``.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def tokenizer(ranks: dict[bytes, int], added: dict[str, int] | None = None) -> Callable[[str], list[int]]:
    """A function from text to ids.  The name of an ``added`` token, such as an
    end-of-text mark, becomes its single id wherever a text has it."""

    def encoder(pattern: str) -> Callable[[str], list[int]]:
        encoding = tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens=added or {})
        return partial(encoding.encode, allowed_special="all")

    ordinary = encoder(SPLIT)

    def encode(text: str) -> list[int]:
        ids, start = [], 0
        for run in LONG_SPACE.finditer(text):
            # The last character before a word is split with that word.
            end = run.end() - (run.end() < len(text))
            ids += ordinary(text[start : run.start()]) + encoder(r"\s+")(text[run.start() : end])
            start = end
        return ids + ordinary(text[start:]) if start else ordinary(text)

    return encode


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file of base64 tokens and their ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def read_added(path: str) -> dict[str, int]:
    """Names and ids of the tokens added to a vocabulary, from its JSON file."""
    with open(path, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


def vocabulary_path(name: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> str:
    """A vocabulary in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
