"""Loading public tokenizer files inside tasks, and splitting text as they do.

The files are read once per Python process from a folder that every machine
has. Texts made only of characters in ``COMMON`` are split here, with the
pattern that the files state; all others are left to the tokenizer library.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import regex
import tiktoken
from tokenizers import Tokenizer

#: Latin, Greek, Cyrillic, general punctuation, currency, kana, Chinese and Hangul:
#: blocks in which character classes don't differ between Unicode versions.
UNCOMMON = regex.compile(
    r"[^\x00-ɏͰ-ԯ -⁯₠-₿　-ヿ一-鿿가-힣]"
)
#: The split patterns of the byte-level and of the lower-case word vocabulary.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
END_OF_TEXT = "<|endoftext|>"


def tokenizer_folder(folder: str | None) -> str:
    """The given folder, or the one named by TOKENIZER_DIR."""
    return folder or os.environ["TOKENIZER_DIR"]


@lru_cache(maxsize=4)
def library_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=2)
def byte_level(folder: str) -> tiktoken.Encoding:
    """The byte-level vocabulary in the faster of the two libraries that read it; ids are the same."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        "byte_bpe_50k", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
    )
