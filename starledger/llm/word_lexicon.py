"""Encoding and decoding with a lower-case word vocabulary, by lexicon.

The frequent words of the collection are compiled into a minimal acyclic
transducer: an automaton in which words share both their beginnings and their
endings, and whose edges carry numbers that add up to the word's rank, the key
to its token ids. Spark sends the file to every machine, where all processes
map the same copy into memory. Words outside the lexicon are merged by the
tokenizer itself, so the lexicon changes the speed and never the result.

Defined results: a null or empty text gives no ids and decodes to an empty
string. Strings of special tokens inside a text become those tokens. Texts
with characters whose class depends on the Unicode version go to the tokenizer
library whole. Repeated rows are encoded each. An empty table gives an empty
result.
"""

from __future__ import annotations

import os
import tempfile
import unicodedata
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starledger.llm.frequent import most_frequent
from starledger.llm.vocabularies import UNCOMMON, WORD_SPLIT, library_tokenizer, tokenizer_folder

VOCABULARY = "word_bpe_49k.json"
SPLIT = regex.compile(WORD_SPLIT)
#: Special tokens, recognised before anything else. They are kept by the split.
SPECIAL = regex.compile(r"(<\|startoftext\|>|<\|endoftext\|>)")
#: About how many words a lexicon has. It is small enough to build on one machine; other words are merged.
LEXICON_WORDS = 50_000
#: Most characters of a word in a lexicon.
LONGEST = 60
#: Encoded words that one process remembers before it starts afresh.
REMEMBERED = 300_000
#: Documents encoded together, so that each of their distinct words is looked up once.
TOGETHER = 250


def frequent_words(docs: DataFrame, most: int = LEXICON_WORDS) -> list[str]:
    """About the ``most`` most frequent words of all texts, in code-point order."""
    words = docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
    words = words.filter(F.char_length("word").between(1, LONGEST))
    counts = words.groupBy("word").agg(F.count("*").alias("n")).filter("n > 1")
    return sorted(r["word"] for r in most_frequent(counts, "word", most).collect())


class Transducer:
    """The compiled lexicon: edges sorted by (state, byte), word ranks on edges, ids by rank.

    One file of 32-bit numbers: the lengths of the five tables, then the tables.
    """

    def __init__(self, numbers: np.ndarray):
        ends = np.cumsum(np.append(5, numbers[:5]))
        self.edges, self.targets, self.ranks, self.first_id, self.ids = (
            numbers[a:b] for a, b in zip(ends[:-1], ends[1:])
        )

    @classmethod
    def open(cls, path: str) -> Transducer:
        return cls(np.memmap(path, dtype="<u4", mode="r"))

    def find(self, words: list[bytes]) -> np.ndarray:
        """The rank of each word, or -1; all words take each step together."""
        data = np.frombuffer(b"".join(words) + b"\0", dtype=np.uint8)
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        starts = np.cumsum(lengths) - lengths
        found = np.full(len(words), -1, dtype=np.int64)
        walking = np.arange(len(words)) if len(self.edges) else np.arange(0)
        state = np.zeros(len(walking), dtype=np.uint32)
        rank = np.zeros(len(walking), dtype=np.int64)
        step = 0
        while len(walking):
            # Byte 0 ends a word, so the end of a word is an edge like any other.
            at_end = lengths[walking] == step
            symbol = np.where(at_end, 0, data[starts[walking] + step * ~at_end])
            key = (state << np.uint32(8)) | symbol.astype(np.uint32)
            edge = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
            known = self.edges[edge] == key
            rank = rank + self.ranks[edge]
            found[walking[known & at_end]] = rank[known & at_end]
            on = known & ~at_end
            walking, state, rank = walking[on], self.targets[edge[on]], rank[on]
            step += 1
        return found

    def ids_of(self, rank: int) -> list[int]:
        return self.ids[self.first_id[rank] : self.first_id[rank + 1]].tolist()


def compile_lexicon(words: list[bytes], ids: list[list[int]]) -> np.ndarray:
    """The transducer of distinct ``words`` in byte order, as one array of numbers.

    States are made final bottom-up as soon as no later word can extend them;
    equal ones (same edges to same states) are merged at that moment.
    """
    merged: dict[tuple, int] = {(): 0}  # edges of a finished state -> its number
    sizes = [1]  # words that end below each finished state
    open_path: list[list[tuple[int, int]]] = [[]]  # finished edges of each state along the last word

    def finish(depth: int, last: bytes) -> None:
        while len(open_path) - 1 > depth:
            edges = tuple(open_path.pop())
            state = merged.setdefault(edges, len(merged))
            if state == len(sizes):
                sizes.append(sum(sizes[target] for _, target in edges))
            open_path[-1].append((last[len(open_path) - 1], state))

    last = b""
    for word in (w + b"\0" for w in words):
        finish(len(os.path.commonprefix([last, word])), last)
        open_path.extend([] for _ in range(len(word) - len(open_path) + 1))
        last = word
    finish(0, last)
    root = tuple(open_path[0])

    # The root is numbered 0 in the file and the state without edges last.
    end = len(merged)
    number = lambda state: state or end
    rows = []
    for edges, state in [(root, None), *((e, s) for e, s in merged.items() if e)]:
        before = 0
        for symbol, target in edges:
            rows.append(((0 if state is None else state) << 8 | symbol, number(target), before))
            before += sizes[target]
    rows.sort()
    edge_table = np.array(rows, dtype="<u4").reshape(-1, 3)
    first_id = np.cumsum([0, *map(len, ids)])
    flat = [i for own in ids for i in own]
    tables = [edge_table[:, 0], edge_table[:, 1], edge_table[:, 2], first_id, flat]
    return np.concatenate([[len(t) for t in tables], *tables]).astype("<u4")


class WordCodec:
    """Encodes texts by words; remembers words it has met."""

    def __init__(self, tokenizer: Tokenizer, lexicon: Transducer | None):
        self.tokenizer, self.lexicon = tokenizer, lexicon
        self.ids: dict[str, str] = {}  # word -> its ids, as text
        self.tokens: dict[str, str] = {}  # word -> its tokens as they decode
        for token in tokenizer.get_added_tokens_decoder().values():
            self._learn(token.content, [tokenizer.token_to_id(token.content)])
        self.special = dict(self.ids), dict(self.tokens)

    def _learn(self, word: str, ids: list[int]) -> None:
        self.ids[word] = " ".join(map(str, ids))
        self.tokens[word] = " ".join(map(self.tokenizer.id_to_token, ids))

    def merge(self, word: str) -> list[int]:
        """Exact ids of one word, by the tokenizer's merges."""
        plain = word.isascii() and word.isprintable() and " " not in word  # such characters stand for themselves
        symbols = word if plain else "".join(s for s, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(word))
        return [token.id for token in self.tokenizer.model.tokenize(symbols)]

    def learn(self, words: set[str]) -> None:
        new = list(words.difference(self.ids))
        ranks = self.lexicon.find([w.encode() for w in new]).tolist() if self.lexicon else [-1] * len(new)
        for word, rank in zip(new, ranks):
            self._learn(word, self.lexicon.ids_of(rank) if rank >= 0 else self.merge(word))

    def words(self, text: str) -> list[str]:
        """The words of one text, special tokens included."""
        out: list[str] = []
        for stretch in SPECIAL.split(text) if "<|" in text else [text]:
            if stretch in self.special[0]:
                out.append(stretch)
                continue
            if not stretch.isascii():
                # The tokenizer lowers each character by itself, without a final sigma.
                stretch = unicodedata.normalize("NFC", stretch).replace("Σ", "σ")
            out.extend(SPLIT.findall(stretch.lower()))
        return out

    def encode(self, texts: list[str]) -> Iterator[tuple[str, str]]:
        """(ids joined by spaces, decoded text) of each text."""
        if len(self.ids) > REMEMBERED:
            self.ids, self.tokens = map(dict, self.special)
        split = [None if not t.isascii() and UNCOMMON.search(t) else self.words(t) for t in texts]
        self.learn({word for words in split if words for word in words})
        for text, words in zip(texts, split):
            if words is None:
                ids = self.tokenizer.encode(text, add_special_tokens=False).ids
                yield " ".join(map(str, ids)), self.tokenizer.decode(ids, skip_special_tokens=False)
            else:
                yield " ".join([self.ids[w] for w in words]), " ".join([self.tokens[w] for w in words])


def ship_lexicon(docs: DataFrame, tokenizer: Tokenizer, most: int = LEXICON_WORDS) -> str:
    """Compile the frequent words of ``docs`` and have Spark copy the file to every executor; return its name."""
    codec = WordCodec(tokenizer, None)
    words = sorted((w.encode(), w) for w in frequent_words(docs, most) if SPLIT.findall(w) == [w] and "\0" not in w)
    name = f"lexicon-{uuid.uuid4().hex}.u4"
    path = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="lexicon-")), name)
    compile_lexicon([w for w, _ in words], [codec.merge(w) for _, w in words]).tofile(path)
    docs.sparkSession.sparkContext.addFile(path)
    return name


@lru_cache(maxsize=1)
def _codec(vocabulary: str, lexicon: str) -> WordCodec:
    return WordCodec(library_tokenizer(vocabulary), Transducer.open(SparkFiles.get(lexicon)))


def encode_documents(docs: DataFrame, tokenizers: str | None = None, most: int = LEXICON_WORDS) -> DataFrame:
    """``doc_id, n_tokens, ids, decoded`` of every text; ``ids`` are decimal, joined by one space."""
    vocabulary = os.path.join(tokenizer_folder(tokenizers), VOCABULARY)
    lexicon = ship_lexicon(docs, library_tokenizer(vocabulary), most)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(vocabulary, lexicon)
        for batch in batches:
            for start in range(0, batch.num_rows, TOGETHER):
                part = batch.slice(start, TOGETHER)
                encoded = list(codec.encode([t or "" for t in part.column(1).to_pylist()]))
                ids, decoded = zip(*encoded)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array([i.count(" ") + 1 if i else 0 for i in ids], pa.int64()),
                        pa.array(ids, pa.string()),
                        pa.array(decoded, pa.string()),
                    ],
                    ["doc_id", "n_tokens", "ids", "decoded"],
                )

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, n_tokens long, ids string, decoded string")
