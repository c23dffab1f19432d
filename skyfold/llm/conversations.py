"""Repair the structure of conversations with the cheapest edits.

A well-formed conversation has turns whose role initials read ``(s?(ua)+)?``: an
optional system turn, then user and assistant in pairs, or nothing at all. Each turn
is kept, given another role or deleted, and empty turns can be inserted. Turns without
text and repeats must go; an unfinished turn costs extra unless it goes.

The cheapest edits are found in one pass over the turns in order. After each turn,
at most one way of editing survives for each place in the pattern. The survivors share
their beginnings in a tree of back pointers; as soon as all of them have the same next
edit, it is final and leaves memory. So a conversation of any length is repaired with
the few turns that are still open, although ties are decided by comparing all open edits.
"""

from __future__ import annotations

import hashlib
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

DELETE, INSERT, NEW_ROLE, UNFINISHED = 2, 5, 1, 5

# Places in the pattern: nothing yet, after system, after user, after assistant.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
NEXT_ROLE = {EMPTY: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
PLACE_OF = {"user": USER, "assistant": ASSISTANT}
KEPT_PLACE = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
# (p, q): whatever follows, going on from place p costs at most this much more than from place q.
CATCH_UP = {
    (EMPTY, SYSTEM): 0, (EMPTY, USER): 5, (EMPTY, ASSISTANT): 0,
    (SYSTEM, USER): 5, (SYSTEM, ASSISTANT): 10,
    (USER, EMPTY): 7, (USER, SYSTEM): 5, (USER, ASSISTANT): 5,
    (ASSISTANT, EMPTY): 2, (ASSISTANT, SYSTEM): 0, (ASSISTANT, USER): 5,
}


class Edit:
    """A node of the back pointer tree: an edit with its cost and resulting turn, the edit before it and those after it."""

    __slots__ = ("letter", "cost", "turn", "before", "depth", "after")

    def __init__(self, letter: str, cost: int, turn: tuple, before: Edit | None):
        self.letter, self.cost, self.turn, self.before, self.after = letter, cost, turn, before, set()
        self.depth = before.depth + 1 if before else 0


def _reads_smaller(a: Edit, b: Edit) -> bool:
    """Whether the open edits up to ``a`` come before those up to ``b`` in text order."""
    left, right = [], []
    while a is not b:
        if a.depth >= b.depth:
            left.append(a.letter)
            a = a.before
        else:
            right.append(b.letter)
            b = b.before
    return left[::-1] < right[::-1]


class Repair:
    """Finds the cheapest edits of one conversation, given turn by turn.

    ``add`` and ``end`` return the edits that have become final. Of equally cheap
    ones, those whose letters (D, I, K, R) read smallest are chosen.
    """

    def __init__(self):
        self.root = Edit("", 0, (), None)
        self.ways = {EMPTY: (0, self.root)}

    def add(self, number: int | None, role: str, text: str, fault: str | None) -> list[Edit]:
        found: dict[int, tuple[int, Edit]] = {}
        late = UNFINISHED if fault == "truncated" else 0
        for place, way in self._with_insertions().items():
            self._offer(found, place, way, "D", DELETE, (number, role, text))
            if fault in ("blank", "duplicate"):
                continue
            kept = KEPT_PLACE.get((place, role[:1])) if role else place
            if kept is not None:
                self._offer(found, kept, way, "K", late, (number, role, text))
            new = NEXT_ROLE[place]
            self._offer(found, PLACE_OF[new], way, "R", NEW_ROLE + late, (number, new, text))
        beaten = {q for (p, q), more in CATCH_UP.items() if p in found and q in found and found[p][0] + more < found[q][0]}
        return self._move_to({place: way for place, way in found.items() if place not in beaten})

    def end(self) -> list[Edit]:
        ways = self._with_insertions()
        done = [ways[place] for place in (EMPTY, ASSISTANT) if place in ways]
        best = done[0] if len(done) == 1 or self._better(*done[0], *done[1]) else done[1]
        return self._move_to({ASSISTANT: best})

    @staticmethod
    def _better(cost: int, edit: Edit, other_cost: int, other: Edit) -> bool:
        return cost < other_cost or cost == other_cost and _reads_smaller(edit, other)

    def _offer(self, ways: dict, place: int, way: tuple[int, Edit], letter: str, cost: int, turn: tuple) -> bool:
        """Go to ``place`` by one more edit, unless a better way there is known."""
        new = way[0] + cost, Edit(letter, cost, turn, way[1])
        if place in ways and not self._better(*new, *ways[place]):
            return False
        ways[place] = new
        return True

    def _with_insertions(self) -> dict[int, tuple[int, Edit]]:
        ways, todo = dict(self.ways), list(self.ways)
        while todo:
            place = todo.pop()
            role = NEXT_ROLE[place]
            if self._offer(ways, PLACE_OF[role], ways[place], "I", INSERT, (None, role, "")):
                todo.append(PLACE_OF[role])
        return ways

    def _move_to(self, ways: dict[int, tuple[int, Edit]]) -> list[Edit]:
        """Take over the surviving ways, forget dead ends and hand out the edits that all ways share."""
        old, self.ways = self.ways, ways
        for _, edit in ways.values():
            while edit is not self.root and edit not in edit.before.after:
                edit.before.after.add(edit)
                edit = edit.before
        alive = {id(edit) for _, edit in ways.values()}
        for _, edit in old.values():
            while edit is not self.root and not edit.after and id(edit) not in alive:
                edit.before.after.discard(edit)
                edit = edit.before
        final = []
        while len(self.root.after) == 1 and id(self.root) not in alive:
            (self.root,) = self.root.after
            self.root.before = None
            final.append(self.root)
        return final


def _initial(role: Column) -> Column:
    return F.substring(role, 1, 1)


def find_faults(turns: DataFrame) -> DataFrame:
    """The turns (conv_id, turn, role, text) with their first fault, and ``illegal`` where a turn may not follow the one before.

    Faults are ``blank``: only white space; ``duplicate``: role and text stand in an
    earlier turn; ``truncated``: the text does not end with a full stop, exclamation or
    question mark. White space is space, tab and line ends. Null roles and texts count
    as one space. Turns of equal number go by role, then text; null numbers come first,
    and rows without conv_id form one conversation. The rows of a conversation come out
    in order within one partition. Other columns are left out.
    """
    shown = F.regexp_replace("text", r"[\x20\x09-\x0D]+\z", "")
    space = F.lit(" ")
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", space).alias("role"),
                        F.coalesce("text", space).alias("text")).repartition("conv_id")
    in_order = [F.col("turn").asc_nulls_first(), "role", "text"]
    copies = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    pair = F.concat(F.lag(_initial(F.col("role"))).over(Window.partitionBy("conv_id").orderBy(*in_order)), _initial(F.col("role")))
    return (
        rows.withColumn("_copy", F.row_number().over(copies))
        .withColumn("fault", F.when(shown == "", "blank").when(F.col("_copy") > 1, "duplicate")
                    .when(~F.substring(shown, -1, 1).isin(".", "!", "?"), "truncated"))
        .withColumn("illegal", F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)))
        .drop("_copy").sortWithinPartitions("conv_id", *in_order)
    )


def _edits(batches):
    """Edits of conversations whose turns arrive in order; one conversation may span many batches."""
    current, repair, step, out = None, None, 0, []

    def hand_out(final: list[Edit]) -> None:
        nonlocal step
        for edit in final:
            out.append((current[0], step, edit.letter, edit.cost, *edit.turn))
            step += 1

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[] for _ in names]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    names, types = ["conv_id", "step", "edit", "cost", "turn", "role", "text"], None
    for batch in batches:
        types = types or [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
        for conv_id, *turn in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "fault"))):
            if current != (conv_id,):
                if repair:
                    hand_out(repair.end())
                current, repair, step = (conv_id,), Repair(), 0
            hand_out(repair.add(*turn))
        yield batch_of(out)
        out = []
    if repair:
        hand_out(repair.end())
        yield batch_of(out)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make each conversation well-formed.

    ``turns`` comes from :func:`find_faults`. One row per edit: conv_id, step (from 0),
    edit (K keep, R new role, D delete, I insert), its cost, and the number, role and
    text of the turn after the edit; an inserted turn has no number. The repaired
    conversation is the rows other than D. Costs: 1 for a new role, 2 to delete, 5 to
    insert and 5 for every truncated turn that stays. Blank and duplicate turns are
    always deleted. An empty role takes no place in the pattern, so its turn may stay
    anywhere. An empty table has no edits.
    """
    schema = StructType([turns.schema["conv_id"], StructField("step", LongType()), StructField("edit", StringType()),
                         StructField("cost", LongType()), StructField("turn", LongType()), StructField("role", StringType()),
                         StructField("text", StringType())])
    return turns.select("conv_id", "turn", "role", "text", "fault").mapInArrow(_edits, schema)


def _digests(batches):
    current, cost, letters, digest, first = None, 0, [], None, True

    def row():
        return pa.RecordBatch.from_pydict({"conv_id": pa.array(list(current), id_type), "cost": pa.array([cost], pa.int64()),
                                           "audit": ["".join(letters)], "repaired_sha256": [digest.hexdigest()]})

    for batch in batches:
        id_type = batch.schema.field("conv_id").type
        rows = zip(*(batch.column(c).to_pylist() for c in ("conv_id", "edit", "cost", "role", "text")))
        for conv_id, edits in groupby(rows, lambda r: r[0]):
            if current != (conv_id,):
                if current:
                    yield row()
                current, cost, letters, digest, first = (conv_id,), 0, [], hashlib.sha256(), True
            for _, letter, price, role, text in edits:
                letters.append(letter)
                cost += price
                if letter != "D":
                    digest.update(f"{'' if first else chr(10)}{role}:{text}".encode("utf-8", "surrogatepass"))
                    first = False
    if current:
        yield row()


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cost, letters and digest of its repair.

    ``gaps`` counts the turn numbers missing between the first and the last; ``illegal``
    the turns that may not follow the one before; ``audit`` has one letter per edit.
    ``repaired_sha256`` is the digest of the repaired turns as ``role:text`` lines. It
    depends on all turns in order, so one task streams through each conversation.
    """
    faults = find_faults(turns)
    number = F.col("turn")
    counts = faults.groupBy("conv_id").agg(
        F.coalesce(F.max(number) - F.min(number) + 1 - F.count_distinct(number), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == kind).alias(kind) for kind in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"))
    schema = StructType([faults.schema["conv_id"], StructField("cost", LongType()), StructField("audit", StringType()),
                         StructField("repaired_sha256", StringType())])
    # The digests read the edits in the order in which the repair wrote them: nothing between them moves rows.
    digests = repair_conversations(faults).mapInArrow(_digests, schema).withColumnRenamed("conv_id", "_id")
    return counts.join(digests, F.col("conv_id").eqNullSafe(F.col("_id"))).drop("_id")
