"""Repair of conversations whose turns are lost, repeated, cut off or misattributed.

A sound conversation is an optional system turn, then user and assistant turns
in pairs.  Each turn may be kept, given another role or deleted, and empty turns
may be inserted; the cheapest edits are found by dynamic programming.

The state is the role of the last turn so far, so a turn acts on the costs of
the four states as a small matrix whose product takes sums and minima.  Equal
turns in a row (same role, same fault) act as a power of that matrix, which is
put together from remembered squares.  Going back through the turns once gives
the costs of what lies ahead; going forward again then unrolls the choices.

Turns are sorted by conversation and streamed.  A task holds a few bytes per
turn of the longest conversation, as the audit that it returns does; texts
beyond ``HELD_BYTES`` wait in a private temporary file.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mobiflow.llm.texts import WHITE_SPACE, small_batches

HELD_BYTES = 16_000_000
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

# States: nothing yet, then the last role.  A conversation may end in the first and last.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
ALTERNATE = (USER, USER, ASSISTANT, USER)  # the state after an inserted turn or a new role
KEEP = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
SOUND_PAIRS = {"su", "ua", "au"}
NEVER = 1 << 40

Costs = tuple[int, int, int, int]
AT_END: Costs = (0, 2 * INSERT, INSERT, 0)


class Symbol(NamedTuple):
    """What the edits depend on: a turn's role initial and first fault."""

    initial: str
    fault: str


def edits(symbol: Symbol, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of a turn as ``(name, cost, next state)``, in the order of their names."""
    yield "D", DELETE, state
    if symbol.fault not in ("blank", "duplicate"):
        extra = TRUNCATED if symbol.fault == "truncated" else 0
        if (kept := KEEP.get((state, symbol.initial))) is not None:
            yield "K", extra, kept
        yield "R", REROLE + extra, ALTERNATE[state]


@lru_cache(maxsize=4096)
def power(symbol: Symbol, exponent: int) -> tuple[Costs, ...]:
    """Least cost from state to state over ``2 ** exponent`` equal turns."""
    if exponent:
        half = power(symbol, exponent - 1)
        return tuple(tuple(min(half[i][k] + half[k][j] for k in range(4)) for j in range(4)) for i in range(4))
    rows = []
    for state in range(4):
        row, inserted = [NEVER] * 4, 0
        for _ in range(3):  # two inserted turns lead back to the same role
            for _, cost, after in edits(symbol, state):
                row[after] = min(row[after], inserted + cost)
            state, inserted = ALTERNATE[state], inserted + INSERT
        rows.append(tuple(row))
    return tuple(rows)


@lru_cache(maxsize=65_536)
def advance(symbol: Symbol, length: int, ahead: Costs) -> tuple[Costs, int]:
    """Costs before a run of equal turns, given those after it.

    The least of them is taken off and returned too, so few vectors occur.
    """
    exponent = 0
    while length >> exponent:
        if length >> exponent & 1:
            ahead = tuple(min(a + b for a, b in zip(row, ahead, strict=True)) for row in power(symbol, exponent))
        exponent += 1
    least = min(ahead)
    return tuple(cost - least for cost in ahead), least


def cheapest_edits(symbols: list[Symbol]) -> tuple[int, Iterator[tuple[str, int]]]:
    """The least cost, and the edits with the state after each.

    Of equally cheap ones, the edits whose names come first in the alphabet.
    """
    runs = [(symbol, sum(1 for _ in same)) for symbol, same in groupby(symbols)]
    after, total, costs = [], 0, AT_END
    for symbol, length in reversed(runs):
        after.append(costs)
        costs, least = advance(symbol, length, costs)
        total += least

    def choices() -> Iterator[tuple[str, int]]:
        state = START
        for symbol, length in runs:
            ahead = after.pop()
            while length:
                now, least = advance(symbol, length, ahead)
                rest, gone = advance(symbol, length - 1, ahead)
                options = [(name, cost + gone + rest[to], to) for name, cost, to in edits(symbol, state)]
                options.append(("I", INSERT + least + now[ALTERNATE[state]], ALTERNATE[state]))
                name, _, state = min(option for option in options if option[1] == least + now[state])
                length -= name != "I"
                yield name, state
        while AT_END[state]:
            state = ALTERNATE[state]
            yield "I", state

    return total + costs[START], choices()


class Conversation:
    """Turns of one conversation in order, and what is known of them."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id = conv_id
        self.symbols: list[Symbol] = []
        self.texts = tempfile.SpooledTemporaryFile(max_size=HELD_BYTES)
        self.numbers: list[int] = []  # least, greatest and how many distinct turn numbers
        self.illegal = 0

    def add(self, turn: int | None, role: str, text: str, fault: str) -> None:
        symbol = _symbol(role[:1], fault)
        if self.symbols:
            self.illegal += self.symbols[-1].initial + symbol.initial not in SOUND_PAIRS
        self.symbols.append(symbol)
        pickle.dump((turn, role, text), self.texts, protocol=5)
        if turn is not None:
            low, high, distinct = self.numbers or (turn, turn, 1)
            self.numbers = [low, turn, distinct + (turn != high)]

    def gaps(self) -> int:
        low, high, distinct = self.numbers or (0, 0, 1)
        return high - low + 1 - distinct

    def repaired(self) -> tuple[int, Iterator[tuple]]:
        """The least cost and one row per edit: ``edit, fault, turn, role, text``."""
        cost, choices = cheapest_edits(self.symbols)

        def rows() -> Iterator[tuple]:
            self.texts.seek(0)
            place = 0
            for edit, state in choices:
                if edit == "I":
                    yield edit, "", None, ROLES[state], ""
                    continue
                turn, role, text = pickle.load(self.texts)
                yield edit, self.symbols[place].fault, turn, ROLES[state] if edit == "R" else role, text
                place += 1
            self.texts.close()

        return cost, rows()


@lru_cache(maxsize=1024)
def _symbol(initial: str, fault: str) -> Symbol:
    return Symbol(initial, fault)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[Conversation]:
    current = None
    for batch in small_batches(batches, 1024):
        for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if current is None or conv_id != current.conv_id:
                if current:
                    yield current
                current = Conversation(conv_id)
            current.add(*turn)
    if current:
        yield current


def _in_batches(rows: Iterator[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    kinds = {"long": pa.int64(), "string": pa.string()}
    fields = [field.split() for field in schema.split(", ")]
    held, size = [], 0

    def batch() -> pa.RecordBatch:
        arrays = [pa.array(column, kinds[kind]) for column, (_, kind) in zip(zip(*held, strict=True), fields, strict=True)]
        return pa.RecordBatch.from_arrays(arrays, [name for name, _ in fields])

    for row in rows:
        held.append(row)
        size += sum(len(value) for value in row if isinstance(value, str))
        if len(held) == 1024 or size > HELD_BYTES:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def _edited_turns(conversations: Iterator[Conversation]) -> Iterator[tuple]:
    for conversation in conversations:
        for step, row in enumerate(conversation.repaired()[1]):
            yield conversation.conv_id, step, *row


def _reports(conversations: Iterator[Conversation]) -> Iterator[tuple]:
    for conversation in conversations:
        cost, rows = conversation.repaired()
        audit, digest, between = bytearray(), hashlib.sha256(), ""
        for edit, _, _, role, text in rows:
            audit += edit.encode()
            if edit != "D":
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
        faults = [symbol.fault for symbol in conversation.symbols]
        counts = [faults.count(fault) for fault in ("blank", "duplicate", "truncated")]
        yield conversation.conv_id, conversation.gaps(), *counts, conversation.illegal, cost, audit.decode(), digest.hexdigest()


EDITED = "conv_id long, step long, edit string, fault string, turn long, role string, text string"
REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)


def _streamed(turns: DataFrame, result: Callable[[Iterator[Conversation]], Iterator[tuple]], schema: str) -> DataFrame:
    """Find each turn's first fault, sort the turns, and pass them to ``result`` by conversation."""
    said = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    ).repartition("conv_id")
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    spoken = F.rtrim("text", F.lit(WHITE_SPACE.decode()))
    fault = (
        F.when(spoken == "", "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.substring(spoken, -1, 1).isin(".", "!", "?"), "truncated")
        .otherwise("")
    )
    return (
        said.withColumn("copy", F.row_number().over(earlier))
        .sortWithinPartitions(F.asc_nulls_first("conv_id"), F.asc_nulls_first("turn"), "role", "text", "copy")
        .select("conv_id", "turn", "role", "text", fault.alias("fault"))
        .mapInArrow(lambda batches: _in_batches(result(_conversations(batches)), schema), schema)
    )


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every edit of the cheapest repair, in order, with the turn that results.

    ``turns`` has ``conv_id, turn, role, text``; other columns are not read.
    Turns follow their number (null first), then role and text.  A null role or
    text counts as empty; rows with a null ``conv_id`` form one conversation.  A
    turn's ``fault`` is ``blank`` without visible text, ``duplicate`` if role and
    text came before, ``truncated`` if it does not end in ``.``, ``!`` or ``?``,
    else empty.  Returns ``conv_id, step, edit, fault, turn, role, text``, where
    ``edit`` is K (kept), R (new role), D (deleted: not part of the repaired
    conversation) or I (inserted).
    """
    return _streamed(turns, _edited_turns, EDITED)


def repair_report(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Per conversation: its faults, the cost and edits of its repair, and a digest.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may
    not follow each other, and ``repaired_sha256`` covers the repaired turns as
    ``role:text`` lines.  Conversations that only ``conv_ids`` names have no
    turns: their counts are 0, and the audit is empty.
    """
    report = _streamed(turns, _reports, REPORT)
    if conv_ids is None:
        return report
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    empty = {**dict.fromkeys(counts, 0), "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    ids = conv_ids.select(F.col("conv_id").cast("long")).distinct().withColumnRenamed("conv_id", "known_id")
    return (
        ids.join(report, F.col("known_id").eqNullSafe(F.col("conv_id")), "left")
        .drop("conv_id").withColumnRenamed("known_id", "conv_id").fillna(empty)
    )
