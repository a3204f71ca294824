"""Cheapest repair of conversations to an optional system message and alternating turns.

A repaired conversation is empty, or an optional system message followed by one
or more pairs of a user and an assistant message. Keeping a message is free,
giving it another role costs 1, deleting it 2, inserting an empty one 5, and
leaving a truncated one in place 5. Blank messages and repeats of an earlier
message have to go. The edits are written as an audit with one letter each:
Delete, Insert, Keep, Rerole. Of equally cheap audits the first in
alphabetical order counts.

Costs are computed from the last message to the first, for each message and each
role that may be due there. That leaves one best edit per node. Nodes are then
ranked by their audits over one, two, four, ... edits, while pointers double the
distance they span. The ranks choose between a start with and one without a
system message, and the pointers give the path.

Every conversation is read twice in one sorted pass: first an outline without
texts, from which the edits follow, then the texts. So a task holds about a
hundred bytes per message of one conversation, and never its texts.

Defined results: a null role or text counts as one space. Rows without a turn
come first; rows of the same turn follow by role and text. Rows without a
conversation id form one conversation. Conversations listed in ``expected``
that have no messages are reported with zeros and an empty audit. An empty
table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WHITE = " \t\n\v\f\r"
#: What is due: a user message or the end, a reply, a system message, the first user message after it.
ENDED, REPLY, SYSTEM, OPENED = range(4)
DUE = "uasu"
NAMES = ("user", "assistant", "system", "user")
AFTER = (REPLY, ENDED, OPENED, REPLY)
STATES = len(DUE)
IMPOSSIBLE = 1 << 40
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
LEGAL = {"su", "ua", "au"}
#: Characters of a text that order messages of one turn; a digest orders the rest.
HEAD = 64
REPORTED = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


@lru_cache(maxsize=1 << 16)
def best_edits(initial: str, faulty: bool, truncated: bool, later: tuple[int, ...]) -> tuple[int, tuple, tuple, tuple]:
    """Costs, letters and jumps for each state before one message, given the costs after it.

    Costs are relative to the least one, which comes first, so few different
    arguments occur. A jump counts nodes, of which each message has ``STATES``.
    """
    best = []
    for state in range(STATES):
        after = AFTER[state]
        options = [(DELETE + later[state], "D", STATES)]
        if not faulty:
            kept = later[after] + TRUNCATED * truncated
            if initial == DUE[state]:
                options.append((kept, "K", STATES + after - state))
            if state != SYSTEM:
                options.append((kept + REROLE, "R", STATES + after - state))
        best.append(min(options))
    inserted = [(INSERT + best[AFTER[state]][0], "I", AFTER[state] - state) for state in (ENDED, REPLY)]
    best[ENDED], best[REPLY] = min(best[ENDED], inserted[0]), min(best[REPLY], inserted[1])
    best[OPENED] = min(best[OPENED], (INSERT + best[REPLY][0], "I", REPLY - OPENED))
    costs, letters, jumps = zip(*best)
    least = min(costs)
    return least, tuple(min(cost - least, IMPOSSIBLE) for cost in costs), letters, jumps


def least_path(letters: np.ndarray, jump: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rank of the audit from each start, and the nodes on its way; the last node is the end."""
    rank, paths, end = letters.astype(np.int64), starts[:, None], len(jump) - 1
    while (paths[:, -1] != end).any():
        rank = np.unique(rank * (rank.max() + 1) + rank[jump], return_inverse=True)[1]
        paths = np.hstack([paths, jump[paths]])
        jump = jump[jump]
    return rank[starts], paths


def cheapest_audit(outline: list[tuple[str, bool, bool]]) -> tuple[int, int, str]:
    """Cost, starting state and audit for messages given as (initial of the role, must go, truncated)."""
    # After the last message only insertions are left.
    costs, total = (0, INSERT, IMPOSSIBLE, 2 * INSERT), 0
    letters, jumps = [("\0", "I", "\0", "I")], [(STATES, ENDED - REPLY, STATES - SYSTEM, REPLY - OPENED)]
    for message in reversed(outline):
        least, costs, edits, targets = best_edits(*message, costs)
        total += least
        letters.append(edits)
        jumps.append(targets)
    codes = np.frombuffer("".join("".join(edits) for edits in reversed(letters)).encode() + b"\0", np.uint8)
    jump = np.arange(len(codes)) + np.append(np.array(jumps[::-1]).ravel(), 0)
    starts = np.array([ENDED, SYSTEM])
    ranks, paths = least_path(codes, np.minimum(jump, len(codes) - 1), starts)
    (cost, _), chosen = min(((costs[start], rank), i) for i, (start, rank) in enumerate(zip(starts, ranks.tolist())))
    return total + cost, int(starts[chosen]), codes[paths[chosen]].tobytes().replace(b"\0", b"").decode()


def repaired(texts: Iterator[tuple[str, str]], start: int, audit: str) -> Iterator[tuple[str, str]]:
    """Apply an audit to the (role, text) pairs of a conversation."""
    state = start
    for edit in audit:
        if edit == "I":
            yield NAMES[state], ""
        else:
            role, text = next(texts)
            if edit == "D":
                continue
            yield role if edit == "K" else NAMES[state], text
        state = AFTER[state]


def _report(rows: Iterator[tuple]) -> tuple[tuple, int]:
    """Fault counts, cost and audit of one conversation, and its starting state, from its outline."""
    outline, seen, turns, distinct_turns = [], set(), [], 0
    blanks = duplicates = cut = illegal = 0
    for _, _, turn, role, digest, blank, truncated, _ in rows:
        if role is None:  # only says that the conversation exists
            continue
        if turn is not None and (not turns or turn != turns[-1]):
            distinct_turns += 1
            turns = [turns[0] if turns else turn, turn]
        duplicate = not blank and (role, digest) in seen
        seen.add((role, digest))
        truncated = truncated and not (blank or duplicate)
        blanks, duplicates, cut = blanks + blank, duplicates + duplicate, cut + truncated
        illegal += bool(outline) and outline[-1][0] + role[:1] not in LEGAL
        outline.append((role[:1], blank or duplicate, truncated))
    gaps = turns[-1] - turns[0] + 1 - distinct_turns if turns else 0
    cost, start, audit = cheapest_audit(outline) if outline else (0, ENDED, "")
    return (gaps, blanks, duplicates, cut, illegal, cost, audit), start


Result = Callable[[int, tuple, Iterator[tuple[str, str]]], Iterator[tuple]]


def _per_conversation(messages: DataFrame, expected: DataFrame | None, result: Result, schema: str) -> DataFrame:
    """Rows that ``result`` makes of each conversation's id, report and repaired messages."""
    said = messages.select(
        "conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    ).withColumn("ending", F.rtrim("text", F.lit(WHITE)))
    keys = [F.substring("text", 1, HEAD).alias("head"), F.xxhash64("text").alias("digest")]
    faults = [(F.col("ending") == "").alias("blank"), (~F.col("ending").rlike(r"[.!?]\z")).alias("truncated")]
    twice = said.select(F.explode(F.array(F.lit(0), F.lit(1))).alias("reading"), "*", *keys, *faults)
    columns = ("conv_id", "reading", "turn", "role", "digest", "blank", "truncated")
    rows = twice.select(*columns, F.when(F.col("reading") == 1, F.col("text")).alias("text"), "head")
    if expected is not None:
        ids = expected.select("conv_id").distinct().withColumn("reading", F.lit(0))
        rows = rows.unionByName(ids, allowMissingColumns=True)
    order = ("conv_id", "reading", "turn", "role", "head", "digest")
    sorted_rows = rows.repartition("conv_id").sortWithinPartitions(*order)

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results() -> Iterator[tuple]:
            read = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
            for conv_id, own in groupby(read, itemgetter(0)):
                readings = groupby(own, itemgetter(1))
                report, start = _report(next(readings)[1])
                texts = ((row[3], row[7]) for _, part in readings for row in part)
                yield from result(conv_id, report, repaired(texts, start, report[-1]))

        found = results()
        while block := list(islice(found, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*block), types)], names)

    target = StructType.fromDDL(schema)
    kinds = {"bigint": pa.int64(), "string": pa.string()}
    types, names = [kinds[field.dataType.simpleString()] for field in target], target.names
    return sorted_rows.select(*columns, "text").mapInArrow(follow, target)


def audit_conversations(messages: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """Per conversation its faults, the cheapest repair and a digest of the repaired messages.

    ``messages`` has ``conv_id, turn, role, text``. The digest is the SHA-256 of
    ``role:text`` lines. ``expected`` may name conversations (``conv_id``) to report in any case.
    """

    def digest(conv_id: int, report: tuple, kept: Iterator[tuple[str, str]]) -> Iterator[tuple]:
        lines, between = hashlib.sha256(), ""
        for role, text in kept:
            lines.update(f"{between}{role}:{text}".encode("utf-8", "replace"))
            between = "\n"
        yield conv_id, *report, lines.hexdigest()

    return _per_conversation(messages, expected, digest, f"{REPORTED}, repaired_sha256 string")


def repair_conversations(messages: DataFrame) -> DataFrame:
    """The messages of all repaired conversations: ``conv_id, turn`` (from 0), ``role, text``."""

    def listed(conv_id: int, report: tuple, kept: Iterator[tuple[str, str]]) -> Iterator[tuple]:
        return ((conv_id, turn, role, text) for turn, (role, text) in enumerate(kept))

    return _per_conversation(messages, None, listed, "conv_id long, turn long, role string, text string")
