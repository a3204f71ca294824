"""Removing passages that occur more than once, with difference-cover anchors.

A passage is a window of ``length`` consecutive words. Hashing every window of
every text would move more data than the texts hold. Instead, shorter anchor
windows are hashed only at the positions of a difference cover: for any two
places in any two texts there is a small shift at which both are cover
positions. So two equal passages always share an anchor that lies at the same
distance from their starts. Only around anchors that occur twice are whole
windows hashed and compared.

Occurrences that meet inside one task already know that they repeat. Just the
first of them goes to the hash's meeting point; the others are spread evenly.
A passage that half of all texts contain is therefore no burden to any task.
Of equal texts only one is compared with the others, since every passage of a
text that has a copy occurs twice.

Defined results: a null or empty text has no words. A text shorter than
``length`` words loses nothing. All occurrences are removed, the first one too,
overlapping ones and those within one text included. Windows are judged on the
input. Two different windows count as equal with a probability of 2**-64.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starledger.llm.word_windows import WindowHasher, mix

LENGTH = 35
#: Perfect difference sets: every shift modulo the period is a difference of two members.
COVERS = {3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}
#: Anchors of fewer words would often repeat by chance.
LEAST_ANCHOR = 8
#: Texts whose windows are compared inside a task before any are sent on.
TOGETHER = 2000

#: Where windows meet, and the text and word at which each starts; the complement of the word if the window is known to repeat.
OCCURRENCES = "meet long, text_key long, start int"


def cover(length: int) -> tuple[int, tuple[int, ...], int]:
    """(period, cover positions, words in an anchor) for passages of ``length`` words."""
    period = max((p for p in COVERS if length - p + 1 >= LEAST_ANCHOR), default=1)
    return period, COVERS.get(period, (0,)), length - period + 1


def split_words(text: str | None) -> list[bytes]:
    """The words between ASCII white space, in UTF-8."""
    return (text or "").encode("utf-8", "replace").split()


@lru_cache(maxsize=1)
def _hasher() -> WindowHasher:
    return WindowHasher()


def anchor_starts(n_words: int, length: int) -> np.ndarray:
    period, places, anchor = cover(length)
    if n_words < length:
        return np.zeros(0, np.int64)
    starts = (np.arange(0, n_words, period)[:, None] + np.array(places)).ravel()
    return starts[starts <= n_words - anchor]


def windows_around(anchors: np.ndarray, n_words: int, length: int) -> np.ndarray:
    """Starts of all passages that hold one of the ``anchors`` within reach of the cover."""
    period, _, _ = cover(length)
    starts = np.unique(anchors[:, None] - np.arange(period))
    return starts[(starts >= 0) & (starts <= n_words - length)]


def _occurrences(found: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Occurrences of hashed windows, given as (text key, starts, hashes) per text."""
    keys = np.repeat(np.array([key for key, _, _ in found], np.int64), [len(s) for _, s, _ in found])
    starts = np.concatenate([np.zeros(0, np.int64), *(s for _, s, _ in found)])
    hashes = np.concatenate([np.zeros(0, np.uint64), *(h for _, _, h in found)])
    _, first, group, sizes = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    later = np.ones(len(hashes), bool)
    later[first] = False
    apart = mix(keys.view(np.uint64) + mix(np.arange(len(keys), dtype=np.uint64)))
    meet = np.where(later, apart, hashes).view(np.int64)
    starts = np.where(sizes[group] > 1, ~starts, starts).astype(np.int32)
    return pa.RecordBatch.from_arrays([pa.array(meet), pa.array(keys), pa.array(starts)], ["meet", "text_key", "start"])


def _repeated(occurrences: DataFrame) -> DataFrame:
    """``text_key, starts``: where each text has windows that occur elsewhere too."""
    met = F.count("*").over(Window.partitionBy("meet"))
    repeated = occurrences.withColumn("met", met).filter("start < 0 or met > 1")
    start = F.when(F.col("start") < 0, F.bitwise_not("start")).otherwise(F.col("start"))
    return repeated.groupBy("text_key").agg(F.collect_set(start).alias("starts"))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text``: every text without the passages that occur elsewhere."""
    _, _, anchor = cover(length)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = _hasher()
        for batch in batches:
            for at in range(0, batch.num_rows, TOGETHER):
                part, found = batch.slice(at, TOGETHER), []
                for key, text in zip(part.column(0).to_pylist(), part.column(1)):
                    words = split_words(text.as_py())
                    starts = anchor_starts(len(words), length)
                    if len(starts):
                        found.append((key, starts, hasher.windows(hasher.totals(words), anchor, starts)))
                yield _occurrences(found)

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = _hasher()
        for batch in batches:
            for at in range(0, batch.num_rows, TOGETHER):
                part, found = batch.slice(at, TOGETHER), []
                for key, text, near in zip(part.column(0).to_pylist(), part.column(1), part.column(2)):
                    words = split_words(text.as_py())
                    starts = windows_around(near.values.to_numpy(), len(words), length)
                    if len(starts):
                        found.append((key, starts, hasher.windows(hasher.totals(words), length, starts)))
                yield _occurrences(found)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, copied, repeated in zip(batch.column(1), batch.column(2).to_pylist(), batch.column(3)):
                words = split_words(text.as_py())
                counts.append(len(words))
                if copied and len(words) >= length:
                    words = []
                elif repeated.is_valid:
                    starts = repeated.values.to_numpy()
                    edges = np.bincount(starts, minlength=len(words) + 1)
                    edges = edges - np.bincount(starts + length, minlength=len(words) + 1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )

    texts = docs.select(F.xxhash64("text").alias("text_key"), "doc_id", "text")
    copies = texts.groupBy("text_key").agg(F.min("doc_id").alias("chosen"), (F.count("*") > 1).alias("copied"))
    near = _repeated(texts.select("text_key", "text").mapInArrow(anchors, OCCURRENCES)).join(copies, "text_key")
    # Both joins with the texts need the same columns, so that they read one shuffle.
    chosen = F.coalesce(F.col("doc_id") <= F.col("chosen"), F.lit(True))
    around = texts.join(near, "text_key").filter(chosen).select("text_key", "text", "starts")
    repeated = _repeated(around.mapInArrow(passages, OCCURRENCES))
    judged = texts.join(copies.join(repeated, "text_key", "left"), "text_key")
    return judged.select("doc_id", "text", "copied", "starts").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept_text string"
    )
