"""Toxicity scores by a convolutional text classifier.

Words are hashed to embeddings. Filters over one, two and three words slide over
the whole text, and the strongest response of each filter, wherever it occurs,
enters a logistic score. The network is trained in numpy on at most
``PER_CLASS`` texts of each label. A held-back fifth of them turns the scores into
probabilities and sets, for each language, the threshold that separates best.

After training, each filter's product with each embedding is tabulated, so a
text only needs table rows, shifted sums and maxima.

Defined results: letter case and ASCII punctuation don't matter. Texts that are null
or have no words score 0. With labels of one kind
only, every text gets 1 or 0 accordingly; without labels, 0. If an id is
labelled twice, the larger label counts. Equal texts get equal scores. An empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.llm.word_windows import WindowHasher

#: Texts of each label that the network is fitted on, at most, and the longest of them in characters.
PER_CLASS = 2500
LONGEST = 100_000
#: Hash buckets of the words (a power of two), numbers per embedding, words per filter, filters of each width.
BUCKETS = 1 << 16
SIZE = 12
WIDTHS = (1, 2, 3)
FILTERS = 8
#: Training texts that a word must occur in to get an embedding; others are alike to the network.
KNOWN = 4
#: Standard errors by which a word's share may differ between the labels by chance.
CHANCE = 2.5
#: Probability from which a text counts as toxic where no threshold of its language is known.
TOXIC = 0.3
#: Words scored together; it bounds the memory of very long texts.
TOGETHER = 1 << 16
SPACED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


@lru_cache(maxsize=1)
def _hasher() -> WindowHasher:
    return WindowHasher()


def words(text: str | None) -> np.ndarray:
    """The bucket of each word of one whole text."""
    hasher = _hasher()
    totals = hasher.text_totals((text or "").lower().encode("utf-8", "replace").translate(SPACED))
    return (hasher.windows(totals, 1) >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int32)


@dataclass
class Network:
    embeddings: np.ndarray  # bucket x SIZE; a last row of zeros pads short texts
    filters: list[np.ndarray]  # per width: word in the filter x SIZE x FILTERS
    weights: np.ndarray  # one per filter
    bias: float = 0.0
    scale: float = 1.0
    shift: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)

    def tables(self) -> list[np.ndarray]:
        """Per width, the response of each filter's words to each bucket."""
        return [np.einsum("bs,wsf->wbf", self.embeddings, f).astype(np.float32) for f in self.filters]


def padded(text: np.ndarray) -> np.ndarray:
    """Words with padding on both sides, so that every filter fits."""
    edge = np.full(WIDTHS[-1] - 1, BUCKETS, np.int32)
    return np.concatenate([edge, text, edge])


def pooled(text: np.ndarray, tables: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each filter's strongest response (0 at least) to padded words, and where it is."""
    best, places = [], []
    for table in tables:
        span = len(text) - len(table) + 1
        response = table[0][text[:span]]
        for i in range(1, len(table)):
            response = response + table[i][text[i : i + span]]
        at = response.argmax(axis=0)
        best.append(np.maximum(response[at, np.arange(FILTERS)], 0))
        places.append(at)
    return np.concatenate(best), np.concatenate(places)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _start(texts: list[np.ndarray], toxic: np.ndarray) -> Network:
    """Small random numbers; the first one of each embedding says how telling the word is."""
    draw = np.random.default_rng(11)
    counts = np.zeros((2, BUCKETS + 1))
    for text, label in zip(texts, toxic):
        counts[int(label), np.unique(text)] += 1
    share = (counts + 0.5) / (np.array([[len(toxic) - toxic.sum()], [toxic.sum()]]) + 1)
    doubt = np.sqrt((1 / (counts + 0.5)).sum(0))
    telling = np.log(share[1] / share[0]) / doubt
    embeddings = draw.normal(0, 0.1, (BUCKETS + 1, SIZE))
    embeddings[:, 0] = np.sign(telling) * np.maximum(np.abs(telling) - CHANCE, 0)
    embeddings[counts.sum(0) < KNOWN] = 0
    embeddings[BUCKETS] = 0
    filters = [draw.normal(0, 0.3, (width, SIZE, FILTERS)) for width in WIDTHS]
    return Network(embeddings, filters, draw.normal(0, 0.3, FILTERS * len(WIDTHS)))


def fit(texts: list[np.ndarray], toxic: np.ndarray, passes: int = 3, batch: int = 32, rate: float = 0.05) -> Network:
    """Train on padded texts by adaptive gradient steps; only the strongest windows get gradients."""
    net = _start(texts, toxic)
    draw = np.random.default_rng(12)
    parts = [net.embeddings, *net.filters, net.weights]
    squares = [np.full(part.shape, 1e-2) for part in parts]
    bias_square = 1e-2
    known = net.embeddings.any(axis=1)
    for _ in range(passes):
        for chosen in np.array_split(draw.permutation(len(texts)), max(1, len(texts) // batch)):
            used = np.unique(np.concatenate([texts[i] for i in chosen]))
            tables = [np.einsum("bs,wsf->wbf", net.embeddings[used], f) for f in net.filters]
            found = [pooled(np.searchsorted(used, texts[i]), tables) for i in chosen]
            features = np.array([best for best, _ in found])
            error = (sigmoid(features @ net.weights + net.bias) - toxic[chosen]) / len(chosen)
            back = error[:, None] * net.weights * (features > 0)
            grads = [np.zeros((len(used), SIZE)), *[np.zeros_like(f) for f in net.filters], features.T @ error]
            for w, width in enumerate(WIDTHS):
                own = slice(w * FILTERS, (w + 1) * FILTERS)
                starts = np.array([places[own] for _, places in found])
                for i in range(width):
                    ids = np.array([texts[t][at + i] for t, at in zip(chosen, starts)])
                    grads[1 + w][i] = np.einsum("tf,tfs->sf", back[:, own], net.embeddings[ids])
                    np.add.at(grads[0], np.searchsorted(used, ids), back[:, own, None] * net.filters[w][i].T)
            grads[0] *= known[used, None]
            rows = [used, *[slice(None)] * (len(parts) - 1)]
            for part, square, grad, at in zip(parts, squares, grads, rows):
                square[at] += grad**2
                part[at] -= rate * grad / np.sqrt(square[at])
            bias_square += error.sum() ** 2
            net.bias -= rate * error.sum() / np.sqrt(bias_square)
    return net


def calibrate(net: Network, texts: list[np.ndarray], toxic: np.ndarray, weights: np.ndarray, langs: list[str | None]) -> None:
    """Fit probabilities to held-back texts, and each language's threshold to those of that language."""
    tables = net.tables()
    raw = np.array([pooled(text, tables)[0] @ net.weights + net.bias for text in texts])
    # Newton steps for scale and shift, drawn a little towards a scale of 1.
    x, beta = np.column_stack([raw, np.ones(len(raw))]), np.array([1.0, 0.0])
    pull = np.array([1.0, 0.01])
    for _ in range(50):
        p = sigmoid(x @ beta)
        slope = x.T @ (weights * (p - toxic)) + pull * (beta - [1, 0])
        curve = (x * (weights * p * (1 - p))[:, None]).T @ x + np.diag(pull)
        beta = beta - np.clip(np.linalg.solve(curve, slope), -2, 2)
    net.scale, net.shift = max(float(beta[0]), 0.01), float(beta[1])
    scores = sigmoid(net.scale * raw + net.shift)
    for lang in {lang for lang in langs if lang is not None}:
        own = np.array([other == lang for other in langs])
        options = np.linspace(0.05, 0.95, 19)
        hits = np.array([(weights * toxic)[own & (scores >= t)].sum() for t in options])
        marked = np.array([weights[own & (scores >= t)].sum() for t in options])
        quality = 2 * hits / (marked + (weights * toxic)[own].sum() + 1e-9)
        best = options[quality >= quality.max() - 1e-9]
        net.thresholds[lang] = float(best[np.abs(best - TOXIC).argmin()])


def train(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> Network | float:
    """Fit on texts of ``docs`` (``doc_id, text, lang``) by ``labels`` (``doc_id, toxic``).

    Without both kinds of labels there is only a constant score.
    """
    known = labels.filter("toxic is not null").groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    sizes = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return float(True in sizes)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    picked = []
    for kind, n in sizes.items():
        own = known.filter((F.col("toxic") == kind) & (draw < int(min(1.0, 1.5 * per_class / n) * (1 << 30))))
        picked.append(own.orderBy(draw, "doc_id").limit(per_class))
    # At most two times per_class ids, whatever the input.
    ids = F.broadcast(picked[0].unionAll(picked[1]))
    sample = docs.select("doc_id", "text", "lang").join(ids, "doc_id").filter(F.char_length("text") <= LONGEST)
    sample = sample.groupBy("doc_id", "toxic").agg(F.min(F.struct("text", "lang")).alias("of"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([words(text.as_py()).tolist() for text in batch["text"]], pa.list_(pa.int32()))
            columns = [batch["doc_id"], batch["toxic"], batch["lang"], found]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "toxic", "lang", "words"])

    schema = "doc_id long, toxic boolean, lang string, words array<int>"
    rows = sample.select("doc_id", "toxic", "of.text", "of.lang").mapInArrow(hashed, schema).toArrow().sort_by("doc_id")
    toxic = rows["toxic"].to_numpy().astype(float)
    if len(set(toxic)) < 2:
        return float(toxic.any())
    texts = [padded(np.asarray(text.as_py(), np.int32)) for text in rows["words"]]
    langs = rows["lang"].to_pylist()
    # Each text stands for all that it was drawn from.
    weights = np.array([sizes[bool(label)] / (toxic == label).sum() for label in toxic])
    weights /= weights.mean()
    order = np.random.default_rng(13).permutation(len(texts))
    held, rest = order[::5], np.setdiff1d(order, order[::5])
    if len(set(toxic[rest])) < 2:
        rest = order
    net = fit([texts[i] for i in rest], toxic[rest])
    calibrate(net, [texts[i] for i in held], toxic[held], weights[held], [langs[i] for i in held])
    return net


def toxicity_of(docs: DataFrame, net: Network | float) -> Column:
    """The probability that the ``text`` of a row is toxic."""
    if not isinstance(net, Network):
        return F.lit(net)
    shared = docs.sparkSession.sparkContext.broadcast((net.tables(), net.weights, net.bias, net.scale, net.shift))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        tables, weights, bias, scale, shift = shared.value
        step = TOGETHER - WIDTHS[-1] + 1  # parts overlap, so no window is cut
        strongest, spoken = np.zeros((len(texts), len(weights))), np.zeros(len(texts), bool)
        for i, text in enumerate(texts):
            found = words(text.as_py())
            own, spoken[i] = padded(found), len(found) > 0
            parts = [pooled(own[at : at + TOGETHER], tables)[0] for at in range(0, len(own) - WIDTHS[-1] + 1, step)]
            strongest[i] = np.max(parts, axis=0)
        return pa.array(np.where(spoken, sigmoid(scale * (strongest @ weights + bias) + shift), 0.0))

    return score("text")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the ids whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted, flagged`` of every text.

    ``predicted`` is 1 for scores of at least ``TOXIC``; ``flagged`` uses the threshold of the text's ``lang``.
    """
    net = train(docs, labels.filter(~held_out(F.col("doc_id"))))
    limits = net.thresholds if isinstance(net, Network) else {}
    own = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])[F.col("lang")] if limits else F.lit(None)
    scored = docs.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        toxicity_of(docs, net).alias("score"),
        F.coalesce(own, F.lit(TOXIC)).alias("threshold"),
    )
    predicted = (F.col("score") >= TOXIC).cast("int").alias("predicted")
    return scored.select("doc_id", "held_out", "score", predicted, (F.col("score") >= F.col("threshold")).alias("flagged"))
