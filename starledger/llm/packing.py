"""Packing documents into fixed-length token sequences.

Each document is encoded and closed with an end id. A document longer than a
sequence is cut into full pieces; only its first piece may be shorter. Pieces
are dealt into groups of bounded size, and each group is packed by best fit
with a fixed number of open sequences: the open sequences are indexed by free
space, the free sizes in use form one bitset, a piece goes where it leaves the
least room, and when too many are open the fullest closes.

Within a group the longest pieces come first, which leaves the short ones to
fill gaps. Groups have the same size at every scale, so the filling degree
does not change with the input.

Defined results: null text counts as empty text and still takes one end id.
Repeated rows are packed as separate documents. An empty table gives an empty
result. Texts of any length are encoded whole.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.vocabularies import byte_level, tokenizer_folder
from starledger.session import write_and_read

SEQUENCE_TOKENS = 1024
END_ID = 2
#: Open sequences per group, and pieces per group.
OPEN_SEQUENCES = 65_536
GROUP_PIECES = 250_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACES = "sequence_id long, offset long"


def cut(n_tokens: int, size: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of ``n_tokens`` ids; only the first may be short."""
    first = n_tokens % size or size
    return [(0, first), *((start, size) for start in range(first, n_tokens, size))]


class OpenSequences:
    """Best fit over a bounded number of open sequences."""

    def __init__(self, size: int, most_open: int):
        self.size, self.most_open = size, most_open
        self.by_free: list[list[int]] = [[] for _ in range(size + 1)]
        self.free_sizes = 0  # bit f is set while a sequence with f free tokens is open
        self.n_open = self.n_made = 0

    def _take(self, free: int) -> int:
        held = self.by_free[free]
        sequence = held.pop()
        if not held:
            self.free_sizes &= ~(1 << free)
        self.n_open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """Where a piece goes: (sequence number, offset)."""
        fitting = self.free_sizes >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.size, self.n_made
            self.n_made += 1
        left = free - length
        if left:
            if self.n_open == self.most_open:
                self._take((self.free_sizes & -self.free_sizes).bit_length() - 1)
            self.by_free[left].append(sequence)
            self.free_sizes |= 1 << left
            self.n_open += 1
        return sequence, self.size - free


def encoded_pieces(
    docs: DataFrame, size: int = SEQUENCE_TOKENS, end_id: int = END_ID, tokenizers: str | None = None
) -> DataFrame:
    """One row per piece of each document: place in the document, length and checksum of its ids."""
    folder = tokenizer_folder(tokenizers)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_level(folder)
        for batch in batches:
            out: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoding.encode_to_numpy(text.as_py() or "", allowed_special="all")
                ids = np.append(ids, end_id).astype("<u4")
                for piece, (start, length) in enumerate(cut(len(ids), size)):
                    out.append((doc_id, piece, start, length, zlib.crc32(ids[start : start + length])))
            columns = list(zip(*out)) or [()] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "piece", "start", "length", "ids_crc32"]
            )

    return docs.select("doc_id", "text").mapInArrow(encode, PIECES)


def pack(
    pieces: DataFrame, size: int = SEQUENCE_TOKENS, most_open: int = OPEN_SEQUENCES, group_pieces: int = GROUP_PIECES
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored ``pieces`` (a ``length`` column, each at most ``size``)."""
    groups = max(1, -(-pieces.count() // group_pieces))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", *(c for c in rows.columns if c not in ("length", "group"))], ascending=False)
        open_sequences = OpenSequences(size, most_open)
        places = [open_sequences.place(length) for length in rows["length"].tolist()]
        first = int(rows["group"].iloc[0]) << 32
        return rows.drop(columns="group").assign(
            sequence_id=[first + s for s, _ in places], offset=[offset for _, offset in places]
        )

    # Rows are dealt by stored position, so no key can make one group larger than the others.
    dealt = pieces.withColumn("group", F.pmod(F.monotonically_increasing_id(), F.lit(groups)))
    return dealt.groupBy("group").applyInPandas(place, f"{fields}, {PLACES}")


def pack_documents(docs: DataFrame, size: int = SEQUENCE_TOKENS, tokenizers: str | None = None) -> DataFrame:
    """Encode, cut and pack whole documents; one row per piece."""
    pieces, _ = write_and_read(encoded_pieces(docs, size, tokenizers=tokenizers), "pieces")
    return pack(pieces, size)
