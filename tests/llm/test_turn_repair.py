"""Repair of conversations against a search through all edits. All turns here are made up."""

from __future__ import annotations

import random
import re

from storeledger.llm import turn_repair
from storeledger.llm.turn_repair import cheapest_edits, repair_conversations, repair_report

COLUMNS = "conv_id bigint, turn int, role string, text string, cost int"


def every_repair(kinds, so_far="", cost=0, audit="", inserted=0):
    """All ways to edit the turns, with at most two insertions in a row."""
    if not kinds:
        yield so_far, cost, audit
    if inserted < 2:
        for initial in "ua":
            yield from every_repair(kinds, so_far + initial, cost + 3, audit + "I", inserted + 1)
    if kinds:
        kind, rest = kinds[0], kinds[1:]
        yield from every_repair(rest, so_far, cost + 4, audit + "D")
        if kind != "d":
            extra = 3 if kind.isupper() else 0
            yield from every_repair(rest, so_far + kind.lower(), cost + extra, audit + "K")
            for initial in "ua":
                yield from every_repair(rest, so_far + initial, cost + 3 + extra, audit + "R")


def test_cheapest_edits_match_a_full_search(monkeypatch):
    rng = random.Random(4)
    for case in range(120):
        monkeypatch.setattr(turn_repair, "SEGMENT", rng.choice([1, 2, 3, 16]))
        kinds = "".join(rng.choices("suaxSUAXd", weights=[2, 4, 4, 1, 1, 2, 2, 1, 3], k=case % 4))
        expected = min((cost, audit) for told, cost, audit in every_repair(kinds) if re.fullmatch("(s?(ua)+)?", told))
        assert cheapest_edits(kinds) == expected, kinds


def test_segments_do_not_change_the_repair_of_long_conversations(monkeypatch):
    rng = random.Random(5)
    for _ in range(5):
        kinds = "".join(rng.choices("uaUAd", k=26))
        found = set()
        for size in (4, 7, 26):
            monkeypatch.setattr(turn_repair, "SEGMENT", size)
            found.add(cheapest_edits(kinds))
        assert len(found) == 1


def test_very_long_conversation():
    cost, audit = cheapest_edits("ua" * 20_000 + "u")
    assert cost == 3 and audit == "K" * 40_001 + "I"


def test_faults_and_repaired_turns(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 1, "user", "Hello."), (1, 4, "assistant", "Hi"),
            (2, None, "assistant", None), (2, 0, None, "Well?"), (3, 7, "user", " \t"), (4, 1, "user", "A."), (4, 2, "user", "B!")]
    table = spark.createDataFrame([(*r, 9) for r in rows], COLUMNS)
    more = spark.createDataFrame([(5, 1), (1, 1)], "conv_id bigint, turns int")
    found = {r.conv_id: r for r in repair_conversations(table, more).collect()}
    told = {i: [(t.role, t.text) for t in r.turns] for i, r in found.items()}
    assert told == {1: [("system", "Be kind."), ("user", "Hello."), ("assistant", "Hi")],
                    2: [], 3: [], 4: [("user", "A."), ("assistant", "B!")], 5: []}
    figures = {i: tuple(r[1:8]) for i, r in found.items()}
    assert figures == {1: (2, 0, 1, 1, 1, 7, "KKDK"), 2: (0, 1, 0, 0, 1, 8, "DD"), 3: (0, 1, 0, 0, 0, 4, "D"),
                       4: (0, 0, 0, 0, 1, 3, "KR"), 5: (0, 0, 0, 0, 0, 0, "")}


def test_empty_table(spark):
    assert repair_report(spark.createDataFrame([], COLUMNS)).collect() == []
