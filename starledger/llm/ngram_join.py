"""Near-duplicate texts by an exact Jaccard join on word n-grams.

Two texts are linked if their sets of five-word shingles have a Jaccard
similarity of 0.8 or more. All n-grams have one global order, the rare ones
first. Linked texts have more than a tenth of their n-grams in common within the
first third of both, so that part alone tells which texts can have a partner.
For pairs of those, the n-grams are cut into vertical fragments by their hashes;
the overlap is counted fragment by fragment and summed, so a very long text is
never compared in one piece.

Equal sets are one node from the start. A group of texts with a common n-gram
isn't expanded into all its pairs: each text is compared with the group's most
typical member and with a neighbour by size first, which joins up nearly all
copies. Then only pairs of nodes that are still in different components are
compared, so no link between components is lost. A pair is left out only if
small sketches of both sets, or their unshared n-grams, prove it too different.

Defined results: a text with fewer than five words has its whole word sequence
as its only shingle. A null, empty or blank text has none and is linked with
nothing. Repeated rows are copies. N-grams and sets are told apart by 64-bit
hashes. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starledger.llm.frequent import most_frequent
from starledger.llm.word_windows import WindowHasher, distinct
from starledger.session import write_and_read

WORDS = 5
#: Least similarity, in hundredths.
SIMILAR = 80
#: Parts of the global order in which overlaps are counted.
FRAGMENTS = 8
#: Texts read together; n-grams that several of them share count as common.
TOGETHER = 2000
#: About how many n-grams are moved to the end of the order. It only affects speed.
COMMON = 200_000
#: 64-bit numbers in the sketch of a set.
SKETCH = 8
#: Bits of the filter that spares texts without candidates; a full filter spares none.
FILTER_BITS = 22


@lru_cache(maxsize=1)
def _hasher() -> WindowHasher:
    return WindowHasher()


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of the word n-grams of one whole text."""
    hasher = _hasher()
    totals = hasher.text_totals((text or "").encode("utf-8", "replace").lower())  # lowers ASCII only
    n = len(totals) - 1
    return distinct(hasher.windows(totals, min(words, n))) if n else np.zeros(0, np.uint64)


def set_id(grams: np.ndarray) -> int:
    """One number for a set of n-grams."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(grams.tobytes())).view(np.int64))


def sketch(grams: np.ndarray) -> np.ndarray:
    """Whether an odd or even number of n-grams falls on each bit; sets differ in no fewer n-grams than bits."""
    odd = np.bincount((grams % np.uint64(64 * SKETCH)).astype(np.int64), minlength=64 * SKETCH) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def leading(grams: np.ndarray, common: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first third of a set's n-grams in the global order, and the weight of each there."""
    first = len(grams) // 3 + 1
    weights = np.zeros(len(grams), np.int64)
    if len(common):
        at = np.minimum(np.searchsorted(common, grams), len(common) - 1)
        weights = np.where(common[at] == grams, weight[at], 0)
        if weights.any():
            order = np.lexsort((grams, weights))
            grams, weights = grams[order], weights[order]
    return grams[:first], weights[:first]


def _row() -> Column:
    return F.xxhash64("doc_id", "text")


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        for at in range(0, batch.num_rows, TOGETHER):
            part = batch.slice(at, TOGETHER)
            yield part, [shingles(text.as_py()) for text in part.column(part.num_columns - 1)]


def _picked(batches: Iterator[pa.RecordBatch], wanted: np.ndarray, mask: int) -> Iterator[pa.RecordBatch]:
    """Only the texts whose row number passes the filter."""
    for batch in batches:
        yield batch.filter(pa.array(np.isin(batch.column(0).to_numpy() & mask, wanted)))


def _sets(docs: DataFrame) -> DataFrame:
    """``row, doc_id, n_shingles, node, sketch`` per text; n-grams that texts read together share are listed on one of them."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in _slices(batches):
            nodes = [set_id(s) if len(s) else None for s in sets]
            different = dict(zip(nodes, sets)).values()  # copies don't make an n-gram common
            grams, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *different]), return_counts=True)
            shared = [{"gram": g, "n": n} for g, n in zip(grams[counts > 1].view(np.int64).tolist(), counts[counts > 1].tolist())]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    part.column(1),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(nodes, pa.int64()),
                    pa.array([sketch(s) for s in sets], pa.list_(pa.int64())),
                    pa.array([shared] + [None] * (len(sets) - 1), pa.list_(pa.struct([("gram", pa.int64()), ("n", pa.int64())]))),
                ],
                ["row", "doc_id", "n_shingles", "node", "sketch", "shared"],
            )

    schema = (
        "row long, doc_id long, n_shingles long, node long, sketch array<long>, shared array<struct<gram:long,n:long>>"
    )
    rows = docs.select(_row().alias("row"), "doc_id", "text")
    return write_and_read(rows.mapInArrow(read, schema), "shingle-sets")[0]


def _common(sets: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most common n-grams, sorted, and their counts: about ``COMMON`` rows."""
    counts = sets.select(F.explode("shared").alias("s")).groupBy("s.gram").agg(F.sum("s.n").alias("n"))
    top = most_frequent(counts, "gram", COMMON).toArrow()
    grams = top["gram"].to_numpy().view(np.uint64)
    order = np.argsort(grams)
    return grams[order], top["n"].to_numpy()[order]


def _candidates(docs: DataFrame, sets: DataFrame, common: Broadcast) -> DataFrame:
    """``gram, rank, node, size, sketch, typical, alone, last``: leading n-grams that different sets share.

    ``rank`` is the n-gram's place in the set, from 0. ``typical`` is the shared part of the set. ``last`` is its last shared
    n-gram in the global order, and ``alone`` counts the unshared ones before it.
    """

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, part in _slices(batches):
            different = {set_id(s): s for s in part if len(s)}
            firsts = [leading(s, *common.value) for s in different.values()]
            per_set = [len(grams) for grams, _ in firsts]
            places = [(weights << 24) + np.arange(len(weights)) for _, weights in firsts]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([np.zeros(0, np.uint64), *(grams for grams, _ in firsts)]).view(np.int64)),
                    pa.array(np.repeat(np.array(list(different), np.int64), per_set)),
                    pa.array(np.concatenate([np.zeros(0, np.int64), *places])),
                ],
                ["gram", "node", "place"],
            )

    rows = docs.select("text").mapInArrow(lead, "gram long, node long, place long")
    group = Window.partitionBy("gram")
    shared = (
        rows.withColumns({"low": F.min("node").over(group), "high": F.max("node").over(group)})
        .filter("low != high")
        .select("gram", "node", "place")
        .distinct()
    )
    stored, _ = write_and_read(shared, "shared-ngrams")
    # Unsigned order of the n-gram, as in the arrays.
    last = F.struct(F.shiftright("place", 24).alias("weight"), F.col("gram").bitwiseXOR(F.lit(-(2**63))).alias("gram"))
    nodes = stored.groupBy("node").agg(
        F.count("*").alias("n"), F.max("place").bitwiseAND((1 << 24) - 1).alias("rank"), F.max(last).alias("last")
    )
    sizes = sets.select("node", F.col("n_shingles").alias("size"), "sketch").distinct()
    # Of two linked sets, either has at most a fifth of its n-grams for itself. Where the first of the
    # two thirds ends, over 1/3 - 1/5 of that set is common, and so is over 1/10 of the other one.
    nodes = nodes.join(sizes, "node").filter("n * 10 > size").select(
        "node", "size", "sketch", (F.col("n") / F.col("size")).alias("typical"), (F.col("rank") + 1 - F.col("n")).alias("alone"), "last"
    )
    ranked = stored.select("gram", "node", F.col("place").bitwiseAND((1 << 24) - 1).alias("rank"))
    return write_and_read(ranked.join(nodes, "node"), "candidates")[0]


def _fragments(docs: DataFrame, sets: DataFrame, candidates: DataFrame) -> DataFrame:
    """``node, fragment, grams`` of every set that has candidates, read from one of its texts."""
    texts = sets.join(candidates.select("node").distinct(), "node", "left_semi").groupBy("node").agg(F.min("row").alias("row"))
    mask = (1 << FILTER_BITS) - 1
    bits = texts.select(F.col("row").bitwiseAND(mask).cast("int").alias("bit")).distinct()
    wanted = np.zeros(1 << FILTER_BITS, bool)
    wanted[bits.toArrow()["bit"].to_numpy()] = True
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(wanted))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(shared.value)
        borders = (np.arange(1, FRAGMENTS) * (2**64 // FRAGMENTS)).astype(np.uint64)
        for _, sets in _slices(_picked(batches, np.flatnonzero(wanted), mask)):
            nodes, fragments, grams = [], [], []
            for node, own in {set_id(s): s for s in sets if len(s)}.items():
                for fragment, part in enumerate(np.split(own, np.searchsorted(own, borders))):
                    if len(part):
                        nodes.append(node)
                        fragments.append(fragment)
                        grams.append(part.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes, pa.int64()), pa.array(fragments, pa.int32()), pa.array(grams, pa.list_(pa.int64()))],
                ["node", "fragment", "grams"],
            )

    rows = docs.select(_row().alias("row"), "text").mapInArrow(cut, "node long, fragment int, grams array<long>")
    return write_and_read(rows.groupBy("node", "fragment").agg(F.first("grams").alias("grams")), "fragments")[0]


def _fit(a: Column, b: Column) -> Column:
    """Whether sets of these sizes can be similar at all."""
    return F.least(a, b) * 100 >= F.greatest(a, b) * SIMILAR


def _links(pairs: DataFrame, fragments: DataFrame) -> DataFrame:
    """The ``pairs`` (``a, b, total`` size) that are similar: overlaps per fragment, summed per pair."""
    ours = fragments.select(F.col("node").alias("a"), "fragment", F.col("grams").alias("ours"))
    theirs = fragments.select(F.col("node").alias("b"), "fragment", F.col("grams").alias("theirs"))
    overlaps = (
        pairs.join(ours, "a")
        .join(theirs, ["b", "fragment"])
        .groupBy("a", "b", "total")
        .agg(F.sum(F.size(F.array_intersect("ours", "theirs"))).alias("overlap"))
    )
    similar = overlaps.filter(F.col("overlap") * 100 >= (F.col("total") - F.col("overlap")) * SIMILAR)
    return write_and_read(similar.select("a", "b"), "links")[0]


def _pair(a: str, b: str, size_a: str, size_b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b"), (F.col(size_a) + F.col(size_b)).alias("total")]


def _neighbours(candidates: DataFrame) -> DataFrame:
    """For each node, the most typical member and the neighbour by size that it meets most often in its groups."""
    group = Window.partitionBy("gram")
    by_size = group.orderBy("size", "node")
    others = F.array(
        F.struct(F.lit(0).alias("kind"), F.lag(F.struct("node", "size")).over(by_size).alias("of")),
        F.struct(F.lit(1).alias("kind"), F.max(F.struct("typical", "node", "size")).over(group).dropFields("typical").alias("of")),
    )
    near = candidates.withColumn("others", others).select("node", "size", F.explode("others").alias("other"))
    near = near.filter("other.of.node != node").filter(_fit(F.col("size"), F.col("other.of.size")))
    met = near.groupBy("node", "size", "other").count().groupBy("node", "size", "other.kind")
    best = met.agg(F.max(F.struct("count", "other.of")).alias("best"))
    return best.select(*_pair("node", "best.of.node", "size", "best.of.size")).distinct()


def _across(candidates: DataFrame, components: DataFrame) -> DataFrame:
    """All pairs with a common n-gram whose nodes are in different components and can be similar.

    The first common n-gram of a similar pair lies in the first fifth of both sets, as
    the rest of either must hold the whole overlap. Rare n-grams come first, so a set with
    enough text of its own has none there that others share, and leaves before any pair is made.
    """
    prefixes = candidates.filter(F.col("rank") * 100 <= F.col("size") * (100 - SIMILAR))
    placed = prefixes.join(components, "node", "left").withColumn("root", F.coalesce("root", "node"))
    counts = placed.groupBy("gram", "root").count()
    # Every such pair has a node outside the largest component of the group.
    largest = counts.groupBy("gram").agg(F.max_by("root", F.struct("count", "root")).alias("main"), F.count("*").alias("n"))
    info = ("node", "size", "rank", "sketch", "root", "alone", "last")
    mixed = placed.join(largest.filter("n > 1"), "gram")
    minor = mixed.filter("root != main").select("gram", *[F.col(c).alias(f"{c}_2") for c in info])
    # What the set whose shared n-grams end first has alone up to there, the other set can't have.
    first = F.col("last") <= F.col("last_2")
    own = F.when(first, F.col("size")).otherwise(F.col("size_2")) - F.when(first, F.col("alone")).otherwise(F.col("alone_2"))
    total = F.col("size") + F.col("size_2")
    possible = own * (100 + SIMILAR) >= total * SIMILAR
    # Nor can the overlap exceed what follows the first common n-gram; at later ones, this need not hold.
    following = F.least(F.col("size") - F.col("rank"), F.col("size_2") - F.col("rank_2"))
    possible &= following * (100 + SIMILAR) >= total * SIMILAR
    bits = [F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("sketch_2")[i])) for i in range(SKETCH)]
    possible &= sum(bits[1:], bits[0]) * (100 + SIMILAR) <= total * (100 - SIMILAR)
    pairs = mixed.join(minor, "gram").filter("root != root_2").filter(_fit(F.col("size"), F.col("size_2")) & possible)
    return pairs.select(*_pair("node", "node_2", "size", "size_2")).distinct()


def connected(links: DataFrame) -> DataFrame:
    """``node, root`` of every linked node; the root is the smallest node of its component.

    Each step hangs neighbours on the smallest node that either side knows, so
    distances shrink quickly and no step gathers a component in one place.
    """
    links, state = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b"), None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.unionAll(least.filter("low < a").select("a", F.col("low").alias("b"))).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        links, _ = write_and_read(small.filter("a != b").distinct(), "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now


def _components(docs: DataFrame) -> DataFrame:
    """``row, doc_id, n_shingles, first``: the member with the smallest id of each text's component."""
    sets = _sets(docs)
    common = docs.sparkSession.sparkContext.broadcast(_common(sets))
    candidates = _candidates(docs, sets, common)
    fragments = _fragments(docs, sets, candidates)
    links = _links(_neighbours(candidates), fragments)
    components = connected(links)
    more = _links(_across(candidates, components), fragments)
    if not more.isEmpty():
        components = connected(links.unionAll(more))
    placed = sets.join(components, "node", "left").withColumn("root", F.coalesce("root", "node"))
    member = F.struct("doc_id", "row")
    first = placed.filter("root is not null").groupBy("root").agg(F.min(member).alias("first"))
    # A text without words is alone.
    return placed.join(first, "root", "left").select(
        "row", "doc_id", "n_shingles", F.coalesce("first", member).alias("first")
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id``: the smallest id that each text reaches over links."""
    return _components(docs).select("doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one text of each component, the one with the smallest id, all columns unchanged.

    Rows that agree in id and text stay or go together; remove exact copies first.
    """
    dropped = _components(docs).filter(F.col("row") != F.col("first.row")).select(F.col("row").alias("dropped row")).distinct()
    stored, _ = write_and_read(dropped, "near-duplicates")
    return docs.join(stored, _row() == F.col("dropped row"), "left_anti")
