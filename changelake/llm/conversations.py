"""Repair of conversation structure, with the fewest and cheapest edits.

A conversation should open with at most one system turn, followed by pairs of
a user and an assistant turn.  Its rows stream through one task in the order of
turns.  For each place that a well-formed conversation can be in, the task
carries the cheapest way to get there: its cost, its rank among equally cheap
ways, and a running digest of the repaired text.  How costs and ranks change
from one row to the next takes few forms, so a step is stored as a number of
two bytes.  Steps of giant conversations go to a temporary file of the task.
"""

from __future__ import annotations

import hashlib
import tempfile
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from changelake.llm.common import SLICE_ROWS

WHITE = " \t\n\x0b\x0c\r"
FINE, BLANK, DUPLICATE, TRUNCATED = range(4)
# Places of a well-formed conversation, and where a role's initial leads from each.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
NEXT = ({"s": AFTER_SYSTEM, "u": AFTER_USER}, {"u": AFTER_USER}, {"a": AFTER_ASSISTANT}, {"u": AFTER_USER})
ENDS = (START, AFTER_ASSISTANT)
ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, KEPT_TRUNCATED = 1, 2, 5, 5
# Steps held in memory before they go to a file.
STEPS_IN_MEMORY = 1 << 20


def insertions(place: int, longest: int = 2) -> Iterator[tuple[int, str]]:
    """Places that inserted turns lead to, with the initials of these turns."""
    yield place, ""
    turns = ""
    for _ in range(longest):
        initial = next(i for i in NEXT[place] if i in ROLES)
        place, turns = NEXT[place][initial], turns + initial
        yield place, turns


def row_edits(place: int, initial: str, fault: int) -> Iterator[tuple[int, int, str, str]]:
    """Ways past a row: the place after it, their cost, the edits, and the initials of the turns that they write.

    A capital initial stands for the row's text under a new role, a dot for the row as it is.
    """
    yield place, DELETE, "D", ""
    if fault in (BLANK, DUPLICATE):
        return
    stays = KEPT_TRUNCATED if fault == TRUNCATED else 0
    for at, turns in insertions(place):
        cost, edits = INSERT * len(turns) + stays, "I" * len(turns)
        if initial in NEXT[at]:
            yield NEXT[at][initial], cost, edits + "K", turns + "."
        for role in ROLES:
            if role in NEXT[at]:
                yield NEXT[at][role], cost + REROLE, edits + "R", turns + role.upper()


class Steps:
    """All steps met so far.  A step maps ways known by (cost, rank) to the next ones."""

    def __init__(self):
        self.numbers: dict[tuple, int] = {}
        self.found: list[tuple] = []

    def number(self, ways: tuple, initial: str, fault: int) -> int:
        """The step from ``ways`` (for each place None or the cost above the cheapest and the rank) past a row."""
        key = ways, initial if initial in ("s", "u", "a") else "", fault
        if key not in self.numbers:
            self.numbers[key] = len(self.found)
            self.found.append(self.take(*key))
        return self.numbers[key]

    @staticmethod
    def take(ways: tuple, initial: str, fault: int) -> tuple:
        """The least cost, the next ways, and for each next place where it comes from, by which edits and turns."""
        best: list = [None] * len(ways)
        for place, way in enumerate(ways):
            if way:
                for after, cost, edits, turns in row_edits(place, initial, fault):
                    # No way's edits begin with all of another's, so ranks and then edits give their order.
                    option = way[0] + cost, way[1], edits, place, turns
                    if best[after] is None or option < best[after]:
                        best[after] = option
        least = min(b[0] for b in best if b)
        ranks = {b[1:3]: k for k, b in enumerate(sorted((b for b in best if b), key=lambda b: b[1:3]))}
        return (least, tuple(b and (b[0] - least, ranks[b[1:3]]) for b in best),
                tuple(b and (b[3], b[2], b[4]) for b in best))


class Repair:
    """One conversation on its way through a task."""

    def __init__(self, steps: Steps):
        self.steps = steps
        self.cost, self.ways = 0, ((0, 0), None, None, None)
        self.digests: list = [hashlib.sha256(), None, None, None]
        self.written = [False] * 4
        self.taken, self.file, self.in_file = array("H"), None, 0
        self.faults, self.illegal, self.before = [0] * 4, 0, None
        self.first = self.last = None
        self.turns = 0

    def add(self, turn: int | None, role: str, text: str, fault: int) -> None:
        if turn is not None:
            self.turns += turn != self.last
            self.first = turn if self.first is None else self.first
            self.last = turn
        self.faults[fault] += 1
        initial = role[:1]
        self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
        self.before = initial
        number = self.steps.number(self.ways, initial, fault)
        self.taken.append(number)
        least, self.ways, origins = self.steps.found[number]
        self.cost += least
        digests, written = [None] * 4, [False] * 4
        for place, origin in enumerate(origins):
            if origin:
                came_from, _, turns = origin
                digests[place], written[place] = self.extended(came_from, turns, role, text)
        self.digests, self.written = digests, written
        if len(self.taken) == STEPS_IN_MEMORY:
            self.file = self.file or tempfile.TemporaryFile()
            self.taken.tofile(self.file)
            self.in_file += len(self.taken)
            self.taken = array("H")

    def extended(self, place: int, turns: str, role: str = "", text: str = "") -> tuple:
        """The digest of a way after some more turns, and whether it has any turn."""
        if not turns:
            return self.digests[place], self.written[place]
        lines = "\n".join(f"{role}:{text}" if t == "." else f"{ROLES[t.lower()]}:{text if t.isupper() else ''}" for t in turns)
        digest = self.digests[place].copy()
        digest.update((("\n" if self.written[place] else "") + lines).encode("utf-8", "surrogatepass"))
        return digest, True

    def numbers_backwards(self) -> Iterator[int]:
        yield from reversed(self.taken)
        while self.in_file:
            n = min(self.in_file, STEPS_IN_MEMORY)
            self.in_file -= n
            self.file.seek(2 * self.in_file)
            block = array("H")
            block.fromfile(self.file, n)
            yield from reversed(block)

    def result(self) -> tuple:
        """gaps, blank, duplicate, truncated, illegal, cost, audit and digest."""
        cost, _, end, place, turns = min(
            (way[0] + INSERT * len(turns), way[1], "I" * len(turns), place, turns)
            for place, way in enumerate(self.ways) if way for at, turns in insertions(place) if at in ENDS)
        digest, _ = self.extended(place, turns)
        edits = [end]
        for number in self.numbers_backwards():
            place, edit, _ = self.steps.found[number][2][place]
            edits.append(edit)
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return (gaps, *self.faults[BLANK:], self.illegal, self.cost + cost, "".join(reversed(edits)), digest.hexdigest())


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", deleted_col: str | None = None) -> DataFrame:
    """Repair each conversation to the form: one system turn or none, then pairs of user and assistant turns.

    A blank row has no printed character, a duplicate repeats the role and text
    of an earlier row, and the printed text of a truncated one doesn't end with
    one of ``.!?``; the first of these counts.  Blank and duplicate rows have to
    be deleted.  Keeping a row (K) costs 0, a new role (R) 1, a deletion (D) 2,
    an inserted turn without text (I) 5, and each truncated row that stays 5.
    Of the cheapest repairs the one whose letters come first is taken.

    Returns one row per conversation: ``conv``, ``gaps`` (turn numbers missing
    between the least and the greatest), ``blank``, ``duplicate``,
    ``truncated``, ``illegal`` (neighbours whose roles can't follow each other),
    ``cost``, ``audit`` (the edits' letters) and ``repaired_sha256`` (of the
    lines ``role:text`` that result).

    A null text is empty and a null role has no name.  Rows without a turn come
    first, and rows of one turn are ordered by role and text.  Rows without a
    conversation id form one conversation.  Rows that ``deleted_col`` marks are
    skipped, but their conversation is still in the result; without any other
    row it needs no repair.  An empty table gives no rows; other columns are
    ignored.
    """
    of = lambda c: F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(""))
    gone = F.coalesce(F.col(f"`{deleted_col}`"), F.lit(False)) if deleted_col else F.lit(False)
    rows = turns.select(F.col(f"`{conv_col}`").alias("conv"), F.col(f"`{turn_col}`").cast("long").alias("turn"),
                        of(role_col).alias("role"), F.when(~gone, of(text_col)).alias("text"))
    # One shuffle serves both the search for duplicates and the stream in order of turns.
    dealt = rows.repartition("conv")
    alike = Window.partitionBy("conv", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    marked = dealt.withColumn("seen", F.row_number().over(alike) > 1)
    body = F.rtrim("text", F.lit(WHITE))
    fault = F.when(body == "", BLANK).when(F.col("seen"), DUPLICATE) \
        .when(~F.right(body, F.lit(1)).isin(list(".!?")), TRUNCATED).otherwise(FINE)
    ordered = marked.sortWithinPartitions("conv", F.col("turn").asc_nulls_first(), "role", "text", "seen") \
        .select("conv", "turn", "role", "text", fault.alias("fault"))
    schema = StructType([ordered.schema["conv"]] + StructType.fromDDL(
        "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string").fields)

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps, conv, repair = Steps(), None, None
        for part in (batch.slice(k, SLICE_ROWS) for batch in batches for k in range(0, batch.num_rows, SLICE_ROWS)):
            done = []
            for c, *row in zip(*(column.to_pylist() for column in part.columns)):
                if repair is None or c != conv:
                    if repair:
                        done.append((conv, *repair.result()))
                    conv, repair = c, Repair(steps)
                if row[2] is not None:
                    repair.add(*row)
            yield from as_batch(done)
        if repair:
            yield from as_batch([(conv, *repair.result())])

    arrow = to_arrow_schema(schema)

    def as_batch(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

    return ordered.mapInArrow(stream, schema)
