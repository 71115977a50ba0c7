"""Repair conversations whose turns are blank, repeated, cut off or out of order.

One shuffle brings the turns of a conversation together. Each turn then travels
twice: first its role and fault as one number, later its text. A task plans the
edits from the numbers (``turn_repair``) before the texts stream past, so it
never holds more of a conversation than one byte and one letter a turn. Sorting
spills to disk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weblytics.llm.turn_repair import BLANK, DUPLICATE, ROLES, SOUND, TRUNCATED, RepairPlan

WHITE_SPACE = " \t\n\u000b\f\r"
_SOUND_NEIGHBOURS = {"su", "ua", "au"}
_ROWS_PER_BATCH = 10_000
REPORT = ("gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
          "audit string, repaired_sha256 string")


def _coded_turns(turns: DataFrame) -> DataFrame:
    """All turns as numbers and again as texts, in the order in which a task reads them.

    Turns are ordered by number, nulls first, then by role and text.
    """
    text, role = (F.coalesce(c, F.lit("")) for c in ("text", "role"))
    rows = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), role.alias("role"), text.alias("text"))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")  # uses the same shuffle
    ending = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = (F.when(ending == "", BLANK).when(F.row_number().over(same) > 1, DUPLICATE)
             .when(~ending.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND))
    initial = F.array_position(F.array(*map(F.lit, ROLES[:-1])), F.left("role", F.lit(1)))
    code = F.when(initial > 0, initial - 1).otherwise(len(ROLES) - 1) * 4 + fault
    numbered = rows.withColumn("place", F.row_number().over(in_order)).withColumn("code", code.cast("int"))
    copies = numbered.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("part"))
    only = lambda part, *names: [F.when(F.col("part") == part, F.col(c)).alias(c) for c in names]
    return (copies.select("conv_id", "part", "place", *only(0, "turn", "code"), *only(1, "role", "text"))
            .sortWithinPartitions("conv_id", "part", "place").drop("place"))


class _Conversation:
    """What a task knows of the conversation that is streaming past."""

    def __init__(self, conv_id: object) -> None:
        self.conv_id = conv_id
        self.codes = bytearray()
        self.first_turn = self.last_turn = None
        self.distinct_turns = 0
        self.plan: RepairPlan | None = None
        self.letters: list[str] = []

    def add_code(self, turn: int | None, code: int) -> None:
        self.codes.append(code)
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
            self.distinct_turns += 1

    def repaired(self, edits: Iterable[tuple[str, str]], role: str = "", text: str = "") -> Iterator[tuple[str, str]]:
        """The turns (role, text) that the edits up to one turn leave."""
        for letter, given in edits:
            self.letters.append(letter)
            if letter != "D":
                yield given or role, "" if letter == "I" else text

    def report(self) -> tuple:
        faults = [code & 3 for code in self.codes]
        initials = [ROLES[code >> 2] for code in self.codes]
        gaps = self.last_turn - self.first_turn + 1 - self.distinct_turns if self.distinct_turns else 0
        illegal = sum(a + b not in _SOUND_NEIGHBOURS for a, b in zip(initials, initials[1:], strict=False))
        return (gaps, *(faults.count(fault) for fault in (BLANK, DUPLICATE, TRUNCATED)), illegal, self.plan.cost,
                "".join(self.letters))


def _repaired_stream(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[_Conversation, str | None, str | None]]:
    """(conversation, role, text) of all repaired turns in order; after the last one (conversation, None, None)."""
    now: _Conversation | None = None
    edits: Iterator = iter(())
    for conv_id, part, turn, code, role, text in chain.from_iterable(
            zip(*(column.to_pylist() for column in batch.columns), strict=True) for batch in batches):
        if part == 0:
            if now is None or now.plan is not None:  # the texts of the conversation before are through
                if now is not None:
                    yield from ((now, *turn_) for turn_ in now.repaired(next(edits)))
                    yield now, None, None
                now = _Conversation(conv_id)
            now.add_code(turn, code)
            continue
        if now.plan is None:
            now.plan = RepairPlan(now.codes)
            edits = now.plan.edits()
        yield from ((now, *turn_) for turn_ in now.repaired(next(edits), role, text))
    if now is not None:
        yield from ((now, *turn_) for turn_ in now.repaired(next(edits)))
        yield now, None, None


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _in_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    waiting: list[tuple] = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == _ROWS_PER_BATCH:
            yield _batch(waiting, schema)
            waiting = []
    if waiting:
        yield _batch(waiting, schema)


def _apply(turns: DataFrame, rows_of, columns: str) -> DataFrame:
    """What ``rows_of`` makes of the stream of repaired turns: conv_id and ``columns``."""
    schema = StructType([turns.schema["conv_id"], *StructType.fromDDL(columns)])
    arrow = to_arrow_schema(schema)

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _in_batches(rows_of(_repaired_stream(batches)), arrow)

    return _coded_turns(turns).mapInArrow(per_task, schema)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns after the cheapest repair: conv_id, place (from 0), role, text."""
    def rows_of(stream) -> Iterator[tuple]:
        place = 0
        for conversation, role, text in stream:
            if role is None:
                place = 0
            else:
                yield conversation.conv_id, place, role, text
                place += 1

    return _apply(turns, rows_of, "place bigint, role string, text string")


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row per conversation: what was wrong, what the repair costs, its edits and a digest of the result.

    A turn's first fault counts: blank, duplicate (role and text seen before) or
    truncated (no ``.``, ``!`` or ``?`` at its end). ``gaps`` are missing turn
    numbers, ``illegal`` neighbours whose roles may not follow each other.
    ``audit`` has a letter for every edit (see ``turn_repair``); ``repaired_sha256``
    digests the lines ``role:text``. Null roles and texts count as empty, null
    turn numbers come first, turns of a null ``conv_id`` form one conversation.
    """
    def rows_of(stream) -> Iterator[tuple]:
        digest, separator = hashlib.sha256(), ""
        for conversation, role, text in stream:
            if role is None:
                yield conversation.conv_id, *conversation.report(), digest.hexdigest()
                digest, separator = hashlib.sha256(), ""
            else:
                digest.update(f"{separator}{role}:{text}".encode())
                separator = "\n"

    return _apply(turns, rows_of, REPORT)


def with_empty_conversations(reports: DataFrame, conversations: DataFrame) -> DataFrame:
    """``reports`` with a row for every distinct ``conv_id`` of ``conversations``, also where no turn is left."""
    known = conversations.select(F.col("conv_id").alias("_known")).distinct()
    joined = known.join(reports, F.col("_known").eqNullSafe(F.col("conv_id")), "left")
    empty = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return joined.select(F.col("_known").alias("conv_id"), *(
        F.coalesce(c, F.lit(empty.get(c, 0))).alias(c) for c in reports.columns if c != "conv_id"))
