"""Token counts that merge as little as possible.

A byte-level vocabulary encodes most frequent words as one token. Which ones
is proved once per process: a vocabulary string counts as whole if the
splitter leaves it in one part and the tokenizer gives it one id. Parts of a
text found in that set count 1; only the others are merged, each distinct
part once while it is remembered.

Defined results: a null or empty text has no tokens. The string of a special
token inside a text counts as that one token, as in the tokenizer library.
Repeated rows are counted each. An empty table gives an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from starledger.llm.vocabularies import (
    BYTE_LEVEL_SPLIT,
    END_OF_TEXT,
    UNCOMMON,
    byte_level,
    library_tokenizer,
    tokenizer_folder,
)

SPLIT = regex.compile(BYTE_LEVEL_SPLIT)
#: Merged parts that one process remembers before it starts afresh.
REMEMBERED = 400_000


@lru_cache(maxsize=2)
def whole_tokens(folder: str) -> frozenset[str]:
    """The vocabulary strings that, standing alone, are split into one part and encoded as one token."""
    tokenizer = library_tokenizer(os.path.join(folder, "byte_bpe_50k.json"))
    encoding = byte_level(folder)
    strings = []
    for token in encoding.token_byte_values():
        try:
            strings.append(token.decode("utf-8"))
        except UnicodeDecodeError:  # part of a character
            continue
    encoded = tokenizer.encode_batch(strings, add_special_tokens=False)
    return frozenset(s for s, e in zip(strings, encoded) if len(e.ids) == 1 and SPLIT.findall(s) == [s])


class Surplus(dict):
    """Tokens beyond the first of each part of a text; parts that are whole tokens have none."""

    def __init__(self, encoding: tiktoken.Encoding):
        super().__init__()
        self.encoding = encoding

    def __missing__(self, part: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        surplus = len(self.encoding.encode_ordinary(part)) - 1
        self[part] = surplus
        return surplus


def count_tokens(text: str, whole: frozenset[str], surplus: Surplus, folder: str) -> int:
    """The number of tokens of one text."""
    if not text.isascii() and UNCOMMON.search(text):
        tokenizer = library_tokenizer(os.path.join(folder, "byte_bpe_50k.json"))
        return len(tokenizer.encode(text, add_special_tokens=False).ids)
    plain = text.split(END_OF_TEXT)
    total = len(plain) - 1
    for stretch in plain:
        parts = SPLIT.findall(stretch)
        total += len(parts) + sum([surplus[part] for part in parts if part not in whole])
    return total


def token_counts(docs: DataFrame, limit: int = 512, tokenizers: str | None = None) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every document."""
    folder = tokenizer_folder(tokenizers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole, surplus = whole_tokens(folder), Surplus(byte_level(folder))
        for batch in batches:
            sizes, tokens = [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                sizes.append(len(text.encode()))
                tokens.append(count_tokens(text, whole, surplus, folder))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64()), pa.array([n > limit for n in tokens], pa.bool_())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
