"""Conversation repair against a search through all edits; the turns are made up for the test."""

import hashlib
import random

from skyfold.llm.conversations import Repair, find_faults, repair_conversations, repair_report

AFTER = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(rows):
    """The cheapest edits by trying all: (cost, letters, repaired turns)."""
    best = None

    def go(i, last, cost, letters, turns, inserted):
        nonlocal best
        if best and cost > best[0]:
            return
        if i == len(rows) and last in ("", "a") and (best is None or (cost, letters) < best[:2]):
            best = cost, letters, turns
        new = AFTER[last]
        if inserted < 3:
            go(i, new, cost + 5, letters + "I", turns + [(NAMES[new], "")], inserted + 1)
        if i < len(rows):
            role, text, fault = rows[i]
            go(i + 1, last, cost + 2, letters + "D", turns, 0)
            if fault not in ("blank", "duplicate"):
                late = 5 * (fault == "truncated")
                first = role[:1]
                if not first or first == new or first == "s" and not last:
                    go(i + 1, first or last, cost + late, letters + "K", turns + [(role, text)], 0)
                go(i + 1, new, cost + 1 + late, letters + "R", turns + [(NAMES[new], text)], 0)

    go(0, "", 0, "", [], 0)
    return best


def repaired(rows):
    repair, edits = Repair(), []
    for i, (role, text, fault) in enumerate(rows):
        edits += repair.add(i, role, text, fault)
    edits += repair.end()
    return sum(e.cost for e in edits), "".join(e.letter for e in edits), [e.turn[1:] for e in edits if e.letter != "D"]


def test_equals_search_through_all_edits():
    rng = random.Random(1)
    for _ in range(1500):
        rows = [(rng.choice(["system", "user", "assistant", "user", "assistant", "tool", ""]), f"t{i}",
                 rng.choice([None, None, None, "truncated", "blank", "duplicate"])) for i in range(rng.randrange(7))]
        assert repaired(rows) == cheapest(rows), rows


def test_few_edits_stay_open():
    rng, repair, handed_out = random.Random(2), Repair(), 0
    for i in range(20_000):
        handed_out += sum(e.letter != "I" for e in repair.add(i, rng.choice(["user", "assistant"]), "x", rng.choice([None, None, "truncated", "duplicate"])))
        assert i + 1 - handed_out < 200


TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello"), (1, 5, "assistant", "Hello."),
    (2, 3, "user", "One."), (2, 3, "user", "One."), (2, None, "user", " \t"), (2, 4, "user", "Two!\n"),
    (3, None, None, None), (None, 1, "user", "Who?"), (None, 2, "assistant", "Me."),
]


def table(spark, rows):
    return spark.createDataFrame([(*r, "extra", 1) for r in rows], "conv_id long, turn long, role string, text string, fault string, cost int")


def test_report(spark):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r.conv_id: r for r in repair_report(table(spark, TURNS)).collect()}
    want = {  # gaps, blank, duplicate, truncated, illegal, cost, audit, repaired turns
        1: (2, 0, 0, 1, 1, 2, "KKDK", "system:Be kind.\nuser:Hi.\nassistant:Hello."),
        2: (0, 1, 1, 0, 3, 5, "DKDR", "user:One.\nassistant:Two!\n"),
        3: (0, 1, 0, 0, 0, 2, "D", ""),
        None: (0, 0, 0, 0, 0, 0, "KK", "user:Who?\nassistant:Me."),
    }
    assert got.keys() == want.keys()
    for key, (*counts, text) in want.items():
        assert tuple(got[key])[1:] == (*counts, sha(text)), key


def test_conversations_across_batches(spark):
    rng = random.Random(3)
    rows = [(c, i, rng.choice(["system", "user", "assistant"]), rng.choice(["Same.", f"{c} {i}.", f"{c} {i}", ""]))
            for c in range(40) for i in range(rng.randrange(60))]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        faults = find_faults(table(spark, rows))
        edits = repair_conversations(faults).collect()
        given = faults.collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for c in {r[0] for r in rows}:
        want = repaired([(r.role, r.text, r.fault) for r in sorted((r for r in given if r.conv_id == c), key=lambda r: (r.turn, r.role, r.text))])
        own = sorted((e for e in edits if e.conv_id == c), key=lambda e: e.step)
        assert (sum(e.cost for e in own), "".join(e.edit for e in own), [(e.role, e.text) for e in own if e.edit != "D"]) == want


def test_empty_table(spark):
    assert repair_report(table(spark, TURNS).limit(0)).collect() == []
