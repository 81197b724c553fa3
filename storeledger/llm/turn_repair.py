"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A sound conversation may begin with a system turn and then alternates between
user and assistant, ending with the assistant: its role initials read
``(s?(ua)+)?``. Turns are aligned to such strings by edit distance
(Wagner-Fischer), one alignment for each length that can still be the
cheapest. Ukkonen's band leaves out the cells that cost more than the best
alignment so far, and of equally cheap ones the audit decides, the initials of
the edits in order: Delete, Insert, Keep, Rerole.

Long conversations are aligned segment by segment, from and to every role a
segment can join at, and the cheapest chain is the same as for the whole. The
time grows with the number of turns, and equal segments are aligned once.

Turns are ordered by turn number, nulls first, then role and text. Null roles
and texts are empty. Repeated rows are duplicate turns. A conversation is
handled whole by one task, since its repaired text is one value.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from math import inf
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
SEGMENT = 16
WHITE_SPACE = " \t\n\v\f\r"
LEGAL_PAIRS = {"su", "ua", "au"}
ROLES = {"u": "user", "a": "assistant"}
# The initial that follows each role; the start of a conversation is the empty string.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
REMOVED = "d"
FIGURES = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
REPORT = ", ".join(f"{c} bigint" for c in FIGURES) + ", audit string, turns array<struct<role:string,text:string>>"


def _edit_costs(kind: str, initial: str) -> tuple[float, float]:
    """What it costs to keep a turn of this kind as ``initial``, and to give it that role."""
    if kind == REMOVED:
        return inf, inf
    extra = TRUNCATED if kind.isupper() else 0
    return (extra if kind.lower() == initial else inf), (REROLE + extra if initial in ROLES else inf)


def align(kinds: str, target: str, limit: float) -> tuple[float, str]:
    """Cost and audit of the cheapest edits that turn ``kinds`` into ``target``; no insertion comes last.

    Costs above ``limit`` may be given as infinite.
    """
    n, m = len(kinds), len(target)
    more, fewer = (m, n) if limit == inf else (int(limit // INSERT), int(limit // DELETE))
    rest = [[inf] * (m + 2) for _ in range(n + 1)]
    rest[n][m] = 0
    for i in range(n - 1, -1, -1):
        here, below = rest[i], rest[i + 1]
        for j in range(min(m, i + more, m - n + i + fewer), max(0, i - fewer, m - n + i - more) - 1, -1):
            cost = DELETE + below[j]
            if j < m:
                added = INSERT + here[j + 1] if target[j] in ROLES else inf
                cost = min(cost, added, min(_edit_costs(kinds[i], target[j])) + below[j + 1])
            here[j] = cost
    if rest[0][0] == inf:
        return inf, ""
    audit, i, j = [], 0, 0
    while i < n:
        left = rest[i][j]
        if left == DELETE + rest[i + 1][j]:
            audit.append("D")
            i += 1
        elif target[j] in ROLES and left == INSERT + rest[i][j + 1]:
            audit.append("I")
            j += 1
        else:
            audit.append("K" if left == _edit_costs(kinds[i], target[j])[0] + rest[i + 1][j + 1] else "R")
            i, j = i + 1, j + 1
    return rest[0][0], "".join(audit)


@lru_cache(1 << 16)
def segment_edits(kinds: str, start: str) -> dict[str, tuple[float, str]]:
    """For each role the repaired segment can end with, the cheapest edits after a turn of role ``start``."""
    best: dict[str, tuple[float, str]] = {}
    most = len(kinds) + (DELETE * len(kinds)) // INSERT + 3
    for length in sorted(range(most), key=lambda m: abs(m - len(kinds))):
        for first in ("", "s") if start == "" and length else ("",):
            initials = list(first)
            while len(initials) < length:
                initials.append(NEXT[initials[-1] if initials else start])
            end = initials[-1] if initials else start
            limit = best.get(end, (inf, ""))[0]
            if max(INSERT * (length - len(kinds)), DELETE * (len(kinds) - length)) <= limit:
                found = align(kinds, "".join(initials), limit)
                if found[0] < inf:
                    best[end] = min(found, best.get(end, found))
    return best


def cheapest_edits(kinds: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair.

    ``kinds`` has a letter per turn: its role initial, in upper case if it is
    truncated, or ``d`` if it has to go.
    """
    chains: dict[str, tuple[float, str]] = {"": (0, "")}
    for at in range(0, len(kinds), SEGMENT):
        longer: dict[str, tuple[float, str]] = {}
        for start, (cost, audit) in chains.items():
            for end, (more, edits) in segment_edits(kinds[at:at + SEGMENT], start).items():
                chain = (cost + more, audit + edits)
                longer[end] = min(chain, longer.get(end, chain))
        chains = longer
    closing = {"": "", "s": "II", "u": "I", "a": ""}
    cost, audit = min((cost + INSERT * len(closing[end]), audit + closing[end]) for end, (cost, audit) in chains.items())
    return int(cost), audit


def faults_of(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of every ``(role, text)``: blank, duplicate, truncated or none."""
    seen, faults = set(), []
    for turn in turns:
        told = turn[1].rstrip(WHITE_SPACE)
        fault = "blank" if not told else "duplicate" if turn in seen else "" if told[-1] in ".!?" else "truncated"
        faults.append(fault)
        seen.add(turn)
    return faults


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns after the edits that ``audit`` names."""
    repaired, waiting, last = [], iter(turns), ""
    for edit in audit:
        role, text = next(waiting) if edit != "I" else ("", "")
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES[NEXT[last]]
        repaired.append((role, text))
        last = role[:1]
    return repaired


def repair(rows: list[tuple[int | None, str | None, str | None]]) -> dict:
    """Faults, edits and repaired turns of one conversation, given as ``(turn, role, text)`` in order."""
    turns = [(role or "", text or "") for _, role, text in rows]
    numbers = {number for number, _, _ in rows if number is not None}
    faults = faults_of(turns)
    kinds = "".join(REMOVED if fault in ("blank", "duplicate") else
                    (letter.upper() if fault else letter)
                    for fault, letter in zip(faults, (r[:1] if r[:1] in ("s", "u", "a") else "x" for r, _ in turns)))
    cost, audit = cheapest_edits(kinds)
    initials, counted = [role[:1] for role, _ in turns], Counter(faults)
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            "blank": counted["blank"], "duplicate": counted["duplicate"], "truncated": counted["truncated"],
            "illegal": sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:])), "cost": cost, "audit": audit,
            "turns": [{"role": role, "text": text} for role, text in apply_edits(turns, audit)]}


def repair_conversations(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Repair conversations held as ``(conv_id, turn, role, text)``, one row per conversation.

    Returns the number of missing turn numbers, of turns by fault and of
    neighbours whose roles don't follow each other, the cost and audit of the
    repair, and the repaired ``turns``. ``conversations`` may name further ids
    in ``conv_id``, which are reported even if no row is left of them.
    """
    rows = rows.select("conv_id", F.lit(True).alias("present"), F.col("turn").cast("bigint").alias("turn"), "role", "text")
    if conversations is not None:
        named = conversations.select("conv_id", F.lit(False).alias("present")).distinct()
        rows = rows.unionByName(named, allowMissingColumns=True)
    schema = StructType([rows.schema["conv_id"], *StructType.fromDDL(REPORT)])
    arrow_schema = to_arrow_schema(schema)

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        done: list[dict] = []
        for conversation, group in groupby(every, key=itemgetter(0)):
            done.append({"conv_id": conversation, **repair([row[2:] for row in group if row[1]])})
            if len(done) == 500:
                yield pa.RecordBatch.from_pylist(done, arrow_schema)
                done = []
        if done:
            yield pa.RecordBatch.from_pylist(done, arrow_schema)

    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(repaired, schema)


def repair_report(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What repairing each conversation finds, with a digest of the repaired turns."""
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return repair_conversations(rows, conversations).select(
        "conv_id", *FIGURES, "audit", F.sha2(told.cast("binary"), 256).alias("repaired_sha256"))
