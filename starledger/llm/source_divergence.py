"""How far the word use of each source departs from other sources of its language, and on which words.

Terms are runs of ASCII letters and non-ASCII characters. Each language keeps
the terms that occur in enough of its documents. For every pair of sources, the
squared difference of their smoothed term shares over the sum is added up over
all kept terms. All arithmetic is on integers, so results are exact.

A column holds one source's shares in vocabulary order. The vocabulary is
reordered so that equal shares lie together: terms with the same shares in all
sources are counted as one, and the rest is sorted in segments. Each column is then
a few runs. For a pair, the borders of both columns' runs are merged, and the
difference is taken once per common run and multiplied by its length. Segments
are independent tasks, and their sums are added per pair.

Defined results: null texts, languages and sources count as empty strings. Every
source is compared, with or without kept terms. A language without kept terms has
differences of 0. Repeated rows count each time. An empty table gives an empty
result. Other columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starledger.session import write_and_read

#: Bytes of a text with ASCII letters in lower case and spaces between terms; bytes of other characters stay.
SPACED = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
#: Documents of a language that a kept term occurs in, at least.
LEAST_DOCUMENTS = 10
#: Most telling terms reported per source.
TERMS = 10
#: Shares are stated in units of one part in a thousand million, taken in three steps of a thousand.
STEP, STEPS = 1000, 3
#: Counted terms that a task holds before it passes them on.
HELD = 500_000
#: Numbers in the columns of one vocabulary segment, about.
SEGMENT = 1 << 20


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, documents``: occurrences, and how many documents have the term.

    One row without a term per source and task keeps sources that have none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        occurrences: dict[tuple[str, str], Counter] = {}
        presence: dict[tuple[str, str], Counter] = {}
        held = 0

        def passed_on() -> Iterator[pa.RecordBatch]:
            for (lang, source), counts in occurrences.items():
                documents = presence[lang, source]
                terms = list(counts)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([lang] * len(terms), pa.string()),
                        pa.array([source] * len(terms), pa.string()),
                        pa.array(terms, pa.binary()).cast(pa.string()),
                        pa.array(list(counts.values()), pa.int64()),
                        pa.array([documents[term] for term in terms], pa.int64()),
                    ],
                    ["lang", "source", "term", "n", "documents"],
                )
            occurrences.clear()
            presence.clear()

        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                terms = text.encode("utf-8", "replace").translate(SPACED).split()
                counts = occurrences.setdefault((lang, source), Counter({None: 0}))
                held -= len(counts)
                counts.update(terms)
                held += len(counts)
                presence.setdefault((lang, source), Counter()).update(set(terms))
                if held > HELD:
                    yield from passed_on()
                    held = 0
        yield from passed_on()

    rows = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = rows.mapInArrow(count, "lang string, source string, term string, n long, documents long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def _quotient(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def share(n: Column, total: Column, kept: Column) -> Column:
    """Smoothed share of a term with ``n`` of ``total`` occurrences, given the number of kept terms.

    Long division in small steps stays exact in 64 bits, whatever the counts.
    """
    whole = F.greatest(total + 2 * kept, F.lit(1))
    rest, result = n + 2, F.lit(1).cast("long")
    for step in range(STEPS, 0, -1):
        result += _quotient(rest * STEP, whole) * STEP ** (step - 1)
        rest = rest * STEP % whole
    return result


def departure(p: Column, q: Column) -> Column:
    """The squared difference of two shares over their sum, rounded down."""
    return _quotient((p - q) * (p - q), p + q)


def run_length_sums(shares: np.ndarray, repeats: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Summed departures of every two columns of ``shares``; a row counts ``repeats`` times."""
    order = np.lexsort(shares.T)
    shares, ends = np.asfortranarray(shares[order]), np.cumsum(repeats[order])
    borders = np.ones(shares.shape, bool, order="F")
    borders[:-1] = shares[1:] != shares[:-1]  # the last row of each run
    for a in range(shares.shape[1]):
        for b in range(a + 1, shares.shape[1]):
            last = np.flatnonzero(borders[:, a] | borders[:, b])
            p, q = shares[last, a], shares[last, b]
            lengths = np.diff(ends[last], prepend=0)
            yield a, b, int(((p - q) ** 2 // (p + q) * lengths).sum())


def _segment(rows: pa.Table) -> pa.Table:
    """Summed departures of all pairs of sources over one segment of a language's vocabulary."""
    head = rows.filter(pc.is_valid(rows["sources"]))
    sources = head["sources"].combine_chunks().flatten()
    names, unused = sources.field("source"), sources.field("unused").to_numpy()
    terms = rows.filter(pc.is_valid(rows["shares"])).combine_chunks()
    lists, repeats = terms["shares"].combine_chunks(), terms["repeats"].to_numpy()
    used = lists.flatten()
    shares = np.tile(unused, (len(repeats), 1))
    row = np.repeat(np.arange(len(repeats)), lists.value_lengths().to_numpy())
    shares[row, used.field("place").to_numpy()] = used.field("p").to_numpy()
    sums = np.array(list(run_length_sums(shares, repeats)), np.int64).reshape(-1, 3)
    a, b = (names.take(pa.array(sums[:, i])) for i in (0, 1))
    lang = pa.array([head["lang"][0].as_py()] * len(sums), pa.string())
    return pa.table({"lang": lang, "a": a, "b": b, "value": sums[:, 2]})


def _pairs(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """``lang, source, item, value`` for every two sources of a language, both ways."""
    # Terms with the same shares everywhere are one row that counts several times.
    terms = shares.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("place", "p"))).alias("shares"))
    alike, _ = write_and_read(terms.groupBy("lang", "shares").agg(F.count("*").alias("repeats")), "term-shares")
    listed = F.sort_array(F.collect_list(F.struct("place", "source", "unused")))
    numbers = F.coalesce("count", F.lit(0)) * F.size("sources")
    langs = (
        sources.groupBy("lang")
        .agg(listed.alias("sources"))
        .join(alike.groupBy("lang").count(), "lang", "left")
        .select("lang", "sources", (F.floor(numbers / SEGMENT) + 1).alias("segments"))
    )
    placed = alike.join(langs.select("lang", "segments"), "lang").select(
        "lang", F.pmod(F.xxhash64("shares"), "segments").alias("segment"), "shares", "repeats"
    )
    heads = langs.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("segments") - 1)).alias("segment"), "sources")
    rows = placed.unionByName(heads, allowMissingColumns=True)
    sums = rows.groupBy("lang", "segment").applyInArrow(_segment, "lang string, a string, b string, value long")
    sums = sums.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    ways = [F.struct(F.col(x).alias("source"), F.col(y).alias("item")) for x, y in ("ab", "ba")]
    return sums.select("lang", F.explode(F.array(*ways)).alias("way"), "value").select("lang", "way.*", "value")


def source_divergence(docs: DataFrame) -> DataFrame:
    """``lang, source, part, item, value, rank``: differences to other sources, and the most telling terms.

    Part ``pair`` has every other source of the language; part ``term`` the
    ``TERMS`` terms that a source uses more than its language does.
    """
    counts, _ = write_and_read(term_counts(docs), "term-counts")
    term = Window.partitionBy("lang", "term")
    used = counts.filter("term is not null").withColumns(
        {
            "spread": F.sum("documents").over(term),
            "all": F.sum("n").over(term),
            "first": F.row_number().over(term.orderBy("source")) == 1,
        }
    )
    kept, _ = write_and_read(used.filter(F.col("spread") >= LEAST_DOCUMENTS).drop("spread", "documents"), "kept-terms")
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_if("first").alias("kept"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    sources = (
        counts.select("lang", "source")
        .distinct()
        .join(totals, ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .na.fill(0, ["total", "lang_total", "kept"])
        .withColumns({"place": place, "unused": share(F.lit(0).cast("long"), F.col("total"), F.col("kept"))})
    )
    sources, _ = write_and_read(sources, "sources")
    shares = kept.join(sources, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("total"), F.col("kept")))
    pairs = _pairs(shares.select("lang", "term", "place", "p"), sources)

    general = shares.withColumn("q", share(F.col("all"), F.col("lang_total"), F.col("kept"))).filter("p > q")
    telling = general.select("lang", "source", F.col("term").alias("item"), departure(F.col("p"), F.col("q")).alias("value"))
    group = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [
        rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(group).alias("rank"))
        for part, rows in (("pair", pairs), ("term", telling))
    ]
    return ranked[0].unionAll(ranked[1].filter(F.col("rank") <= TERMS))
