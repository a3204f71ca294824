"""Fingerprints that show what changed: invertible Bloom lookup sketches.

A text is cut into paragraphs, and each paragraph after its first sentence.
Each part's digest is added to three cells of a small table; a cell keeps a
count, the digests and their check sums, combined by exclusive or. Subtracting
two tables cancels all common parts. What is left is peeled: a cell with one
digest gives it away, which frees others. So two versions of a long document
are compared through a few cells, even when only their fingerprints were kept
(:func:`changed_parts`).

If peeling gets stuck, because the texts differ in more parts than fit, a
larger table is built. It is made of blocks: a hash sends each digest to one of
them, and a block takes a few digests whatever the length of the texts, so time
grows with the number of parts. A block that gets stuck is built anew with four
times the cells, until it can be peeled.

The likeness of two texts is the number of parts they share over the number of
different parts in both.

Everything is built-in Spark functions. Defined results: a null text counts as
empty text, whose table is empty; two empty texts have likeness 1. Repeated
parts of one text count once. Equal texts have equal fingerprints.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Cells in each of the three sub-tables of the stored fingerprint.
CELLS = 4
#: Peeling rounds; each frees every cell that holds one digest.
ROUNDS = 12
#: Digests that a block of a larger table takes on average.
PER_BLOCK = 4
#: Cells in each sub-table of a block, tried in turn. Two digests share all their
#: cells of the largest with a probability of 2**-48; only then would all digests
#: of their block count as different.
BLOCK_CELLS = [4**power for power in range(1, 9)]


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def part_digests(text: Column) -> Column:
    """Distinct digests of the parts of a text."""
    paragraphs = F.filter(F.split(text, "\n"), lambda p: F.length(F.trim(p)) > 0)
    parts = F.flatten(F.transform(paragraphs, lambda p: F.split(p, r"(?<=[.!?])\s+", 2)))
    return F.array_distinct(F.transform(parts, lambda p: F.xxhash64(p)))


def signed(digests: Column, sign: int) -> Column:
    """Digests to be added to a table (1) or taken from it (-1)."""
    return F.transform(digests, lambda d: F.struct(F.lit(sign).alias("n"), d.alias("d")))


def _check(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit("check"))


def _combined(a: Column, b: Column, sign: int) -> Column:
    """Cell ``a`` with the content of ``b`` added or taken away."""
    return F.struct(
        (a["n"] + sign * b["n"]).alias("n"), a["d"].bitwiseXOR(b["d"]).alias("d"), a["k"].bitwiseXOR(b["k"]).alias("k")
    )


def sketch(entries: Column, cells: Column) -> Column:
    """Three sub-tables of ``cells`` cells each: structs of count, digests and check sums."""
    none = F.lit(0).cast("long")
    placed = F.transform(
        entries,
        lambda e: F.struct(
            e["n"].alias("n"),
            e["d"].alias("d"),
            _check(e["d"]).alias("k"),
            F.array(*[F.pmod(F.xxhash64(e["d"], F.lit(t)), cells) + t * cells for t in range(3)]).alias("at"),
        ),
    )
    return let(
        placed,
        lambda all_placed: F.transform(
            F.sequence(none, 3 * cells - 1),
            lambda i: F.aggregate(
                all_placed,
                F.struct(F.lit(0).alias("n"), none.alias("d"), none.alias("k")),
                lambda cell, e: F.when(F.array_contains(e["at"], i), _combined(cell, e, 1)).otherwise(cell),
            ),
        ),
    )


def subtract(ours: Column, theirs: Column) -> Column:
    """The table of what only one of two tables holds; counts of their digests are negative."""
    return F.zip_with(ours, theirs, lambda a, b: _combined(a, b, -1))


def peel(table: Column, cells: Column) -> Column:
    """The digests in a subtracted table; null if it gets stuck."""

    def free(state: Column, _: Column) -> Column:
        single = F.filter(state["cells"], lambda c: (F.abs(c["n"]) == 1) & (_check(c["d"]) == c["k"]))
        return let(
            F.array_distinct(single),
            lambda found: F.struct(
                F.when(F.size(found) == 0, state["cells"])
                .otherwise(subtract(state["cells"], sketch(found, cells)))
                .alias("cells"),
                F.concat(state["found"], F.transform(found, lambda c: c["d"])).alias("found"),
                (F.size(found) > 0).alias("going"),
            ),
        )

    start = F.struct(table.alias("cells"), F.array().cast("array<bigint>").alias("found"), F.lit(True).alias("going"))
    peeled = F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), start, lambda s, i: F.when(s["going"], free(s, i)).otherwise(s)
    )
    left = lambda c: (c["n"] != 0) | (c["d"] != 0) | (c["k"] != 0)
    return let(peeled, lambda p: F.when(~F.exists(p["cells"], left), p["found"]))


def peel_in_blocks(ours: Column, theirs: Column) -> Column:
    """The digests that only one of two texts has, through a table of blocks that fits any number of them."""
    entries = F.concat(signed(ours, 1), signed(theirs, -1))
    blocks = F.ceil((F.size(ours) + F.size(theirs)) / PER_BLOCK)
    block = lambda e: F.pmod(F.xxhash64(e["d"], F.lit("block")), blocks)
    placed = F.sort_array(F.transform(entries, lambda e: F.struct(block(e).alias("b"), e["n"].alias("n"), e["d"].alias("d"))))

    def content(own: Column) -> Column:
        tried = F.aggregate(
            F.array(*[F.lit(cells).cast("long") for cells in BLOCK_CELLS]),
            F.lit(None).cast("array<bigint>"),
            lambda done, cells: F.coalesce(done, peel(sketch(own, cells), cells)),
        )
        return F.coalesce(tried, F.transform(own, lambda e: e["d"]))

    def each_block(sorted_entries: Column) -> Column:
        begins = lambda e, i: F.when((i == 0) | (e["b"] != F.get(sorted_entries, i - 1)["b"]), i)
        starts = F.array_compact(F.transform(sorted_entries, begins))
        end = lambda at, j: F.coalesce(F.get(at, j + 1), F.size(sorted_entries))
        return let(
            starts,
            lambda at: F.transform(
                at, lambda start, j: let(F.slice(sorted_entries, start + 1, end(at, j) - start), content)
            ),
        )

    return F.flatten(let(placed, each_block))


def likeness(ours: Column, theirs: Column, our_sketch: Column, their_sketch: Column) -> Column:
    """Shared over different parts of two texts, from their sketches; larger ones are built on failure."""
    both = F.size(ours) + F.size(theirs)
    small = F.lit(CELLS).cast("long")
    different = F.coalesce(peel(subtract(our_sketch, their_sketch), small), peel_in_blocks(ours, theirs))
    return let(F.size(different), lambda d: F.when(both == 0, 1.0).otherwise((both - d) / (both + d)))


def as_text(cells: Column) -> Column:
    """A sketch in hexadecimal: count, digests and check sums of each cell."""
    return F.array_join(F.transform(cells, lambda c: F.concat_ws(".", F.hex(c["n"]), F.hex(c["d"]), F.hex(c["k"]))), "-")


def from_text(fingerprint: Column) -> Column:
    """The sketch that :func:`as_text` wrote."""
    number = lambda cell, i: F.conv(F.split(cell, r"\.")[i], 16, -10)
    return F.transform(
        F.split(fingerprint, "-"),
        lambda c: F.struct(
            number(c, 0).cast("int").alias("n"), number(c, 1).cast("long").alias("d"), number(c, 2).cast("long").alias("k")
        ),
    )


def changed_parts(fingerprint: Column, other: Column) -> Column:
    """Digests of the parts that only one of two texts has, from their stored fingerprints; null if too many."""
    return peel(subtract(from_text(fingerprint), from_text(other)), F.lit(CELLS).cast("long"))


def with_next_text(docs: DataFrame, pieces: int) -> DataFrame:
    """``doc_id, text, next_text``: the text after each one in ascending id; the first follows the last.

    Rows are cut into ranges of ids at ids that occur. The first row of each
    range is also sent to the range before it, so no range has to look into
    another and text is shuffled once.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    wanted = [i / pieces for i in range(pieces)]
    cuts = rows.select(F.percentile_approx(key, wanted, 10_000).alias("cuts"), F.min(key).alias("least")).first()
    starts = sorted({cuts["least"], *(cuts["cuts"] or [])} - {None})
    if not starts:
        return rows.withColumn("next_text", F.lit(""))
    n = len(starts)
    number = F.size(F.filter(F.lit(starts), lambda s: s <= F.col("key"))) - 1
    copies = F.array(
        F.struct(F.col("range").alias("range"), F.lit(0).alias("guest")),
        F.when(F.lit(starts)[F.col("range")] == F.col("key"), F.struct(F.pmod(F.col("range") - 1, F.lit(n)).alias("range"), F.lit(1).alias("guest"))),
    )
    placed = rows.withColumn("key", key).withColumn("range", number).withColumn("to", F.explode(F.array_compact(copies)))
    order = Window.partitionBy("to.range").orderBy("to.guest", "key", F.xxhash64("text"))
    return (
        placed.withColumn("next_text", F.lead("text").over(order))
        .filter("to.guest = 0")
        .select("doc_id", "text", "next_text")
    )


def edited(text: Column, following: Column) -> Column:
    """``text`` with its last quarter replaced by as much of the beginning of ``following``."""
    tail = F.floor(F.char_length(text) / 4).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.char_length(text) - tail), F.substring(following, F.lit(1), tail))


def compare_versions(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited version, and compare it with that version and with the next text."""
    pieces = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = with_next_text(docs, pieces).withColumn("edited_text", edited(F.col("text"), F.col("next_text")))
    digests = texts.select(
        "doc_id",
        F.char_length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited_text").cast("binary"), 256).alias("edited_sha256"),
        F.transform(F.array("text", "edited_text", "next_text"), part_digests).alias("parts"),
    )
    small = F.lit(CELLS).cast("long")
    tables = digests.withColumn("cells", F.transform("parts", lambda parts: sketch(signed(parts, 1), small)))
    own = lambda column: F.col(column)[0]
    alike = F.transform(
        F.sequence(F.lit(1), F.lit(2)),
        lambda i: likeness(own("parts"), F.col("parts")[i], own("cells"), F.col("cells")[i]),
    )
    return tables.withColumn("alike", alike).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(own("cells")).alias("fingerprint"),
        as_text(F.col("cells")[1]).alias("edited_fingerprint"),
        F.col("alike")[0].alias("near_edited"),
        F.col("alike")[1].alias("near_next"),
    )
