"""Language identification by sparse multinomial logistic regression.

Features are hashed character n-grams, weighted by TF-IDF. The weights are
learned with the follow-the-regularised-leader rule under an elastic-net
penalty, which leaves most of them at zero. Held-back training texts then set
one temperature, so that the scores can be read as probabilities.

The model is fitted on at most ``PER_LANGUAGE`` labelled texts per language,
picked by a hash of their id; it is applied to every whole text.

Defined results: a text that is null or has no letter gets ``und`` with score
0, and so does every text if there is nothing to learn from. Equal texts get
equal results. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Labelled texts per language that the model is fitted on, about.
PER_LANGUAGE = 1200
#: Hash buckets of the n-grams (a power of two), and the n-gram lengths.
BUCKETS = 1 << 15
LENGTHS = (2, 3)
LETTER = regex.compile(r"\p{L}")
NOT_LETTERS = regex.compile(r"[^\p{L}\p{M}]+")


@dataclass(frozen=True)
class Model:
    languages: tuple[str, ...]
    idf: np.ndarray  # by bucket
    weights: np.ndarray  # bucket x language
    bias: np.ndarray
    temperature: float


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and counts of the character n-grams of one whole text."""
    letters = f" {NOT_LETTERS.sub(' ', text.lower())} "
    codes = np.frombuffer(letters.encode("utf-32-le", "replace"), dtype="<u4")
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for n in LENGTHS:
        mixed = np.zeros(max(0, len(codes) - n + 1), dtype=np.uint32)
        for i in range(n):
            mixed = (mixed ^ codes[i : i + len(mixed)]) * np.uint32(0x9E3779B1)
            mixed ^= mixed >> np.uint32(15)
        counts += np.bincount(mixed & np.uint32(BUCKETS - 1), minlength=BUCKETS)
    used = np.flatnonzero(counts)
    return used, counts[used]


def tf_idf(used: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    values = np.log1p(counts) * idf[used]
    return values / (np.linalg.norm(values) or 1.0)


def softmax(scores: np.ndarray) -> np.ndarray:
    exp = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return exp / exp.sum(axis=-1, keepdims=True)


def fit(
    texts: list[tuple[np.ndarray, np.ndarray]],
    labels: list[str],
    alpha: float = 0.5,
    beta: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.05,
    passes: int = 3,
) -> Model:
    """Learn from (buckets, counts) pairs; every fifth text only calibrates the temperature."""
    languages = tuple(sorted(set(labels)))
    known = np.zeros(BUCKETS)
    for used, _ in texts:
        known[used] += 1
    idf = np.log((1 + len(texts)) / (1 + known)) + 1
    rows = [(used, tf_idf(used, counts, idf), languages.index(y)) for (used, counts), y in zip(texts, labels)]
    order = np.random.default_rng(7).permutation(len(rows))
    held = [rows[i] for i in order[::5]]
    learned = [rows[i] for k, i in enumerate(order) if k % 5] or held

    # Row BUCKETS is the bias: a feature that every text has, free of penalties.
    z = np.zeros((BUCKETS + 1, len(languages)))
    squares = np.zeros_like(z)

    def weights(at: np.ndarray) -> np.ndarray:
        own, penalty = z[at], np.where(at == BUCKETS, 0.0, l1)[:, None]
        shrunk = np.sign(own) * np.maximum(np.abs(own) - penalty, 0)
        return -shrunk / ((beta + np.sqrt(squares[at])) / alpha + np.where(at == BUCKETS, 0.0, l2)[:, None])

    for _ in range(passes):
        for used, values, label in learned:
            at, x = np.append(used, BUCKETS), np.append(values, 1.0)
            w = weights(at)
            error = softmax(x @ w)
            error[label] -= 1
            gradient = x[:, None] * error
            before = squares[at]
            squares[at] = before + gradient**2
            z[at] += gradient - (np.sqrt(squares[at]) - np.sqrt(before)) / alpha * w

    final = weights(np.arange(BUCKETS + 1))
    scores = np.array([values @ final[used] + final[BUCKETS] for used, values, _ in held])
    right = np.array([label for *_, label in held])

    def loss(temperature: float) -> float:
        return -np.log(softmax(scores / temperature)[np.arange(len(right)), right] + 1e-12).mean()

    temperature = min(np.geomspace(0.05, 5, 60), key=loss)
    return Model(languages, idf, final[:BUCKETS], final[BUCKETS], float(temperature))


def train(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> Model | None:
    """Fit a model on ``labelled`` (``doc_id, text, lang``); None if it has no usable row."""
    usable = labelled.filter("text is not null and lang is not null").filter(F.col("text").rlike(r"\p{L}"))
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [ngrams(text) for text in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array([used.tolist() for used, _ in found], pa.list_(pa.int32())),
                    pa.array([counts.tolist() for _, counts in found], pa.list_(pa.int32())),
                ],
                ["doc_id", "lang", "used", "counts"],
            )

    sample = usable.filter(drawn).select("doc_id", "lang", "text")
    schema = "doc_id long, lang string, used array<int>, counts array<int>"
    rows = sample.mapInArrow(features, schema).toArrow().to_pandas()
    if rows.empty:
        return None
    rows = rows.sort_values("doc_id", kind="stable")
    return fit([(np.asarray(u), np.asarray(c)) for u, c in zip(rows["used"], rows["counts"])], rows["lang"].tolist())


def predict(text: str | None, model: Model | None) -> tuple[str, float]:
    """The language of one whole text and its probability."""
    if not model or not text or not LETTER.search(text):
        return UNDETERMINED, 0.0
    used, counts = ngrams(text)
    scores = tf_idf(used, counts, model.idf) @ model.weights[used] + model.bias
    chances = softmax(scores / model.temperature)
    best = int(chances.argmax())
    return model.languages[best], float(chances[best])


def language_of(docs: DataFrame, model: Model | None) -> Column:
    """A struct of ``lang_pred`` and ``score`` for the ``text`` of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def guess(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([predict(text, shared.value) for text in texts], columns=["lang_pred", "score"])

    return guess("text")


def held_out(doc_id: Column) -> Column:
    """A fixed third of the ids that no model is fitted on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def identify(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` of every text, by a model fitted on the rest of the labelled ones."""
    held = held_out(F.col("doc_id"))
    found = docs.select("doc_id", held.alias("held_out"), language_of(docs, train(docs.filter(~held))).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def in_known_language(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose language is determined with at least this probability, unchanged.

    Without labelled texts no language is known, and all rows stay.
    """
    model = train(docs.filter(~held_out(F.col("doc_id"))))
    if model is None:
        return docs
    found = language_of(docs, model)
    return docs.filter(found["score"] >= least_score)
