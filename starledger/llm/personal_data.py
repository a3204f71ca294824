"""Finding personal data, and the terms that would still give it away.

Patterns find e-mail addresses, IPv4 addresses, card and phone numbers in
whole texts. Hiding only those is not enough if a word nearby identifies the
same person or machine wherever it occurs. So corpus statistics estimate how
much each nearby term tells about a protected value: the pointwise mutual
information of term and value, as a share of the value's own information
content. A term that reveals ``DISCLOSED`` of it or more, in at least
``WITNESSES`` different surroundings, is a finding too. Copies of one passage
are one surrounding, so repeated text proves nothing.

``redact`` replaces values by their kind and revealing terms by ``[TERM]``.

Defined results: a null or empty text has no findings. Matches that fail a
check (an IP part over 255, a wrong Luhn sum, too few digits) are dropped, not
shortened. Rows that agree in id and text share their findings. An empty table
gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.session import write_and_read

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
#: Share of a value's information that a term may reveal, and the surroundings that must agree.
DISCLOSED = 0.8
WITNESSES = 3
#: Characters on each side of a value in which terms are weighed.
NEARBY = 60

# The mail pattern starts at "@" and is extended to the left, and the address
# pattern starts at the first digit of a run: long texts stay linear.
MAIL_DOMAIN = regex.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
MAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
ADDRESS = regex.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = regex.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = regex.compile(r"[0-9]")
WORD = regex.compile(r"\p{L}{3,}")

SPAN = "struct<kind:string,start:int,end:int>"
NEAR = "struct<entity:string,surrounding:long,term:string,start:int,end:int>"


def luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    for domain in MAIL_DOMAIN.finditer(text) if "@" in text else ():
        start = domain.start()
        while start > end and text[start - 1] in MAIL_NAME:
            start -= 1
        if start < domain.start():
            end = domain.end()
            yield start, end


def find_values(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all values, by kind, then start; end exclusive, in code points."""
    found = [("email", *span) for span in emails(text)]
    if not DIGIT.search(text):
        return found
    for match in ADDRESS.finditer(text):
        parts = [part.lstrip("0") or "0" for part in match[0].split(".")]
        if all(len(part) < 4 and int(part) <= 255 for part in parts):
            found.append(("ip", *match.span()))
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 16:
            digits = match[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *match.span()))
    for match in PHONE.finditer(text) if "+" in text else ():
        if 8 <= len(DIGIT.findall(match[0])) <= 15:
            found.append(("phone", *match.span()))
    return found


def covered(found: list[tuple[str, int, int]]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that values cover, in order and without overlaps."""
    starts, ends = [], []
    for _, start, end in sorted(found, key=lambda f: f[1:]):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def nearby_terms(text: str, found: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, str, int, int]]:
    """(value, surrounding, term, start, end) of each word close to a value and outside all values."""
    starts, ends = covered(found)
    for kind, start, end in found:
        low, high = max(0, start - NEARBY), end + NEARBY
        surrounding = crc32((text[low:start] + "\0" + text[end:high]).encode("utf-8", "replace"))
        for word in WORD.finditer(text, low, high):
            before = bisect_left(starts, word.end()) - 1  # the last stretch that starts before the word ends
            if before < 0 or ends[before] <= word.start():
                yield f"{kind}:{text[start:end]}", surrounding, word[0].lower(), *word.span()


def _scan(docs: DataFrame) -> DataFrame:
    """``row, doc_id, base, near`` of every document: its values, and the terms close to them."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        near = pa.struct(
            [("entity", pa.string()), ("surrounding", pa.int64()), ("term", pa.string())]
            + [("start", pa.int32()), ("end", pa.int32())]
        )
        for batch in batches:
            base, close = [], []
            for value in batch.column(2):
                text = value.as_py() or ""
                found = find_values(text)
                base.append([dict(zip(("kind", "start", "end"), f)) for f in found])
                names = ("entity", "surrounding", "term", "start", "end")
                close.append([dict(zip(names, t)) for t in nearby_terms(text, found)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(base, pa.list_(span)), pa.array(close, pa.list_(near))],
                ["row", "doc_id", "base", "near"],
            )

    rows = docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text")
    return rows.mapInArrow(scan, f"row long, doc_id long, base array<{SPAN}>, near array<{NEAR}>")


def _revealing(near: DataFrame, docs: DataFrame, disclosed: float, witnesses: int) -> DataFrame:
    """(entity, term) pairs in which the term reveals the entity."""
    seen = near.select("entity", "term", "surrounding").distinct()
    together = seen.groupBy("entity", "term").agg(F.count("*").alias("both")).filter(F.col("both") >= witnesses)
    entities = (
        near.select("entity", "surrounding").distinct().groupBy("entity").agg(F.count("*").alias("n_entity"))
        .filter(F.col("n_entity") >= witnesses)
    )
    # Documents with each term, over the whole collection.
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}{3,})"), 1))
    terms = docs.select(F.explode(words).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    total = F.lit(float(max(2, docs.count())))
    information = F.log(total / F.col("n_entity"))
    mutual = F.log(F.col("both") * total / (F.greatest("n_term", "both") * F.col("n_entity")))
    return (
        together.join(entities, "entity")
        .join(terms, "term")
        .filter((information > 0) & (mutual >= disclosed * information))
        .select("entity", "term")
    )


def _findings(
    docs: DataFrame, disclosed: float = DISCLOSED, witnesses: int = WITNESSES
) -> tuple[DataFrame, DataFrame]:
    """The stored scan, and ``row, terms`` of the rows in which terms reveal a value."""
    scanned, _ = write_and_read(_scan(docs), "personal-data")
    near = scanned.select("row", F.explode("near").alias("n")).select("row", "n.*")
    pairs, _ = write_and_read(_revealing(near, docs, disclosed, witnesses), "revealing-terms")
    span = F.struct(F.lit(TERM).alias("kind"), "start", "end")
    terms = near.join(pairs, ["entity", "term"]).groupBy("row").agg(F.array_sort(F.collect_set(span)).alias("terms"))
    stored, _ = write_and_read(terms, "term-spans")
    return scanned, stored


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` (values) and ``terms`` (revealing terms) of every document, as arrays of spans."""
    scanned, terms = _findings(docs)
    found = scanned.select("row", "doc_id", "base").join(terms, "row", "left")
    return found.select("doc_id", "base", F.coalesce("terms", F.array().cast(f"array<{SPAN}>")).alias("terms"))


def count_of(kind: str, spans: Column) -> Column:
    """How many of the spans are of this kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def replace_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with each span replaced by its kind; overlapping spans become one."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data replaced in ``text``; rows, null texts and other columns stay."""
    _, terms = _findings(docs)

    @F.pandas_udf("string")
    def hide(texts, revealing):
        return texts.combine(
            revealing,
            lambda text, more: text
            and replace_spans(text, find_values(text) + [(TERM, m["start"], m["end"]) for m in (more if more is not None else [])]),
        )

    row, spans = "_row of spans", "_spans of terms"
    marked = docs.withColumn(row, F.xxhash64("doc_id", "text")).join(
        terms.select(F.col("row").alias(row), F.col("terms").alias(spans)), row, "left"
    )
    return marked.withColumn("text", hide("text", F.col(f"`{spans}`"))).select(*[F.col(f"`{c}`") for c in docs.columns])
