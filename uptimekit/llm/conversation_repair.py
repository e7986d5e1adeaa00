"""Find faults in conversations and repair them with the cheapest edits.

Turns are dealt by conversation and read in order, so a task sees each
conversation once, as a stream. It keeps a symbol for every turn, and the turns
themselves in a buffer that moves to disk when it grows. The symbols of many
conversations are then solved together (see :mod:`uptimekit.llm.role_grammar`)
and the edits applied to the buffered turns.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from uptimekit.llm import role_grammar as grammar

SPACES = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")
LEGAL_NEIGHBOURS = {"su", "ua", "au"}
ROLE_NAMES = {grammar.USER: "user", grammar.ASSISTANT: "assistant"}
BLOCK_TURNS = 50_000
BUFFER_BYTES = 64 << 20
OUTPUT_ROWS = 5_000
OUTPUT_BYTES = 16 << 20

COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal"]


@dataclass
class _Conversation:
    key: Any
    symbols: bytearray = field(default_factory=bytearray)
    sizes: list[tuple[int, int]] = field(default_factory=list)  # bytes of each turn's role and text
    seen: set[bytes] = field(default_factory=set)
    counts: dict[str, int] = field(default_factory=lambda: dict.fromkeys(COUNTS, 0))
    last_turn: int | None = None
    last_role: str | None = None

    def add(self, turn: int | None, role: str, text: str, buffer: BinaryIO) -> None:
        if turn is not None:
            if self.last_turn is not None:
                self.counts["gaps"] += max(turn - self.last_turn - 1, 0)
            self.last_turn = turn
        if self.last_role is not None:
            self.counts["illegal"] += self.last_role[:1] + role[:1] not in LEGAL_NEIGHBOURS
        self.last_role = role
        encoded = role.encode(), text.encode()
        print_ = hashlib.sha256(b"%d:%b%b" % (len(encoded[0]), *encoded)).digest()
        visible = text.rstrip(SPACES)
        symbol = grammar.ROLES.find(role[:1]) % grammar.CUT_OFF if role else len(grammar.ROLES)
        if not visible:
            self.counts["blank"] += 1
            symbol = grammar.WORTHLESS
        elif print_ in self.seen:
            self.counts["duplicate"] += 1
            symbol = grammar.WORTHLESS
        elif not visible.endswith(SENTENCE_ENDS):
            self.counts["truncated"] += 1
            symbol += grammar.CUT_OFF
        self.seen.add(print_)
        self.symbols.append(symbol)
        self.sizes.append((len(encoded[0]), len(encoded[1])))
        buffer.writelines(encoded)

    def repaired(self, edits: str, buffer: BinaryIO) -> Iterator[tuple[str, str, str]]:
        """(edit, role, text) of every turn that stays or is added; reads this conversation's turns."""
        state, turns = grammar.NOTHING, iter(zip(self.symbols, self.sizes))
        for edit in edits:
            if edit == grammar.INSERT:
                state = grammar.AFTER_INSERT[state]
                yield edit, ROLE_NAMES[state], ""
                continue
            symbol, (role_size, text_size) = next(turns)
            role, text = buffer.read(role_size).decode(), buffer.read(text_size).decode()
            if edit == grammar.KEEP:
                state = grammar.after_keep(state, symbol % grammar.CUT_OFF)
                yield edit, role, text
            elif edit == grammar.REROLE:
                state = grammar.AFTER_INSERT[state]
                yield edit, ROLE_NAMES[state], text


Solved = tuple[_Conversation, int, str, BinaryIO]


def _solve(block: list[_Conversation], buffer: BinaryIO) -> Iterator[Solved]:
    """Every conversation with its cost, its edits and the buffer at its first turn.

    Whoever takes a conversation must read all its turns before the next.
    """
    edits = grammar.cheapest_edits(bytes(c.symbols) for c in block)
    buffer.seek(0)
    for conversation in block:
        yield conversation, *edits[bytes(conversation.symbols)], buffer


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[Solved]:
    """Solved conversations, from turns (id, turn, role, text) in order."""
    block: list[_Conversation] = []
    n_turns = 0
    buffer = tempfile.SpooledTemporaryFile(BUFFER_BYTES)
    for batch in batches:
        for key, turn, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if not block or block[-1].key != key:
                if block:
                    block[-1].seen.clear()
                if n_turns >= BLOCK_TURNS or buffer.tell() >= BUFFER_BYTES:
                    yield from _solve(block, buffer)
                    buffer.close()
                    block, n_turns, buffer = [], 0, tempfile.SpooledTemporaryFile(BUFFER_BYTES)
                block.append(_Conversation(key))
            block[-1].add(turn, role, text, buffer)
            n_turns += 1
    yield from _solve(block, buffer)
    buffer.close()


def _in_order(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    rows = turns.select(
        F.col(id_col).alias("id"),
        F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    return rows.repartition("id").sortWithinPartitions("id", F.asc_nulls_first("turn"), "role", "text")


def repair_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """The turns of every repaired conversation: ``id, at, edit, role, text``.

    ``at`` counts from 0. ``edit`` is ``K`` for a turn kept as it is, ``R`` for
    one with a new role, and ``I`` for an empty turn put in where one is missing.
    Input is read as by :func:`audit_conversations`.
    """

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        held = 0
        for conversation, _, edits, buffer in _conversations(batches):
            for at, (edit, role, text) in enumerate(conversation.repaired(edits, buffer)):
                rows.append((conversation.key, at, edit, role, text))
                held += len(text)
                if len(rows) >= OUTPUT_ROWS or held >= OUTPUT_BYTES:
                    yield _batch(rows, types)
                    rows, held = [], 0
        yield _batch(rows, types)

    ordered = _in_order(turns, id_col, turn_col, role_col, text_col)
    types = {id_col: _arrow_type(ordered), "at": pa.int64(), "edit": pa.string(), "role": pa.string(), "text": pa.string()}
    return ordered.mapInArrow(repair, f"`{id_col}` {_kind(ordered)}, at long, edit string, role string, text string")


def audit_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Per conversation, its faults, the cost and letters of its repair, and a digest of the result.

    ``gaps`` counts missing turn numbers, ``blank`` turns without text,
    ``duplicate`` turns equal to an earlier one in role and text, ``truncated``
    turns that do not end a sentence (each turn's first fault counts), and
    ``illegal`` neighbours that may not follow each other. ``cost`` and
    ``audit`` are those of :func:`uptimekit.llm.role_grammar.cheapest_edits`;
    blank and duplicate turns are always deleted. ``repaired_sha256`` is the
    digest of the repaired turns as ``role:text`` lines.

    Turns without a number come first; those with equal numbers are taken by
    role, then text. A null role or text counts as empty. Turns without an id
    form one conversation. An empty table gives no rows. Other columns are
    ignored.
    """

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for conversation, cost, edits, buffer in _conversations(batches):
            digest, separator = hashlib.sha256(), b""
            for _, role, text in conversation.repaired(edits, buffer):
                digest.update(b"%b%b:%b" % (separator, role.encode(), text.encode()))
                separator = b"\n"
            rows.append((conversation.key, *conversation.counts.values(), cost, edits, digest.hexdigest()))
            if len(rows) >= OUTPUT_ROWS:
                yield _batch(rows, types)
                rows = []
        yield _batch(rows, types)

    ordered = _in_order(turns, id_col, turn_col, role_col, text_col)
    types = {id_col: _arrow_type(ordered), **dict.fromkeys([*COUNTS, "cost"], pa.int64()), "audit": pa.string(), "repaired_sha256": pa.string()}
    longs = ", ".join(f"{name} long" for name in [*COUNTS, "cost"])
    return ordered.mapInArrow(audit, f"`{id_col}` {_kind(ordered)}, {longs}, audit string, repaired_sha256 string")


def _kind(ordered: DataFrame) -> str:
    return ordered.schema["id"].dataType.simpleString()


def _arrow_type(ordered: DataFrame) -> pa.DataType:
    return to_arrow_type(ordered.schema["id"].dataType)


def _batch(rows: list[tuple], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], names=list(types))
