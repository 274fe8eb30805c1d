"""Token ids of a byte-level vocabulary, quick for ordinary texts and right for all."""

from __future__ import annotations

import base64
import os
from functools import cached_property

import tiktoken
from tokenizers import Tokenizer

SPECIAL = {"<|endoftext|>": 50256}  # texts that are one id, where they are not read as plain text

# The pattern that splits text before byte-pair merging, as the vocabulary expects it.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


class ByteTokenizer:
    """The vocabulary `byte_bpe_50k` of a folder, by default `TOKENIZER_DIR`.

    `vocabulary` may name another file of ranks (`.tiktoken`) with the same vocabulary as `.json` beside it.
    """

    def __init__(self, vocabulary: str | None = None) -> None:
        self.path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        with open(self.path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens=SPECIAL)

    @cached_property
    def patient(self) -> Tokenizer:
        return Tokenizer.from_file(os.path.splitext(self.path)[0] + ".json")

    def ids(self, text: str, special: bool) -> list[int]:
        """The ids of a text. Strings of special tokens are one id each if `special`, else plain text."""
        try:
            return self.encoding.encode(text, allowed_special="all" if special else set(), disallowed_special=())
        except ValueError:  # the pattern gives up on very long runs of white space
            self.patient.encode_special_tokens = not special
            return self.patient.encode(text, add_special_tokens=False).ids
