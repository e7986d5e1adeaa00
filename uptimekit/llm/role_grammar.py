"""The cheapest edits that make sequences of turns a proper conversation.

A proper conversation is empty, or an optional system turn followed by pairs of
a user turn and an assistant turn. What a turn costs depends only on its symbol
(its role and its fault) and on the turn expected next. So each symbol is a
small table: for every expected turn before and after it, the cheapest edits
between the two. Tables combine like matrices, with sums for products and the
least for sums. Sequences are compressed first: the most frequent neighbours
become a rule of their own, again and again. Each rule's table is computed once
from its two parts and serves every conversation that contains it.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

# A turn's symbol: its role's place here (3 for any other role), plus 4 if its text is cut off.
ROLES = "sua"
CUT_OFF = 4
WORTHLESS = 8  # must be deleted, whatever its role
N_SYMBOLS = 9

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, CUT_OFF_COST = 1, 2, 5, 5

# What has been read last: nothing, a system turn, a user turn or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
AFTER_INSERT = (USER, USER, ASSISTANT, USER)  # an inserted or renamed turn is the one expected next

# Only pairs that occur at least once in this many symbols become a rule.
RULE_ONE_IN = 1000

Table = dict[tuple[int, int], tuple[int, str]]


def after_keep(state: int, role: int) -> int | None:
    """The state after a kept turn, or nothing where its role is not allowed."""
    if ROLES[role : role + 1] == "s":
        return SYSTEM if state == NOTHING else None
    expected = AFTER_INSERT[state]
    return expected if role == expected - 1 else None


def _combine(first: Table, second: Table) -> Table:
    """Cheapest ways through both; of equal costs, the letters that sort first.

    No two ways between the same states have equal costs where one's letters
    begin the other's, so comparing parts is enough.
    """
    out: Table = {}
    for (a, b), (cost, letters) in first.items():
        for c in STATES:
            if (b, c) in second:
                more, rest = second[b, c]
                if (a, c) not in out or cost + more <= out[a, c][0]:
                    way = (cost + more, letters + rest)
                    out[a, c] = min(out.get((a, c), way), way)
    return out


def _insertions() -> Table:
    """At most two inserted turns: a third one returns to where the first one led."""
    none: Table = {(s, s): (0, "") for s in STATES}
    one: Table = none | {(s, AFTER_INSERT[s]): (INSERT_COST, INSERT) for s in STATES}
    return _combine(one, one)


def _turn(symbol: int) -> Table:
    out: Table = {(s, s): (DELETE_COST, DELETE) for s in STATES}
    if symbol != WORTHLESS:
        role, extra = symbol % CUT_OFF, CUT_OFF_COST if symbol >= CUT_OFF else 0
        for s in STATES:
            out[s, AFTER_INSERT[s]] = (REROLE_COST + extra, REROLE)
            kept = after_keep(s, role)
            if kept is not None:
                out[s, kept] = (extra, KEEP)
    return _combine(INSERTIONS, out)


INSERTIONS = _insertions()
TURNS = [_turn(symbol) for symbol in range(N_SYMBOLS)]


def compress(sequences: list[bytes]) -> tuple[list[np.ndarray], list[tuple[int, int]]]:
    """Replace frequent neighbours by new symbols: the shortened sequences, and each rule's two parts."""
    symbols = np.concatenate([np.append(np.frombuffer(s, np.uint8).astype(np.int64), -1) for s in sequences])
    rules: list[tuple[int, int]] = []
    while len(symbols) > 1:
        inside = (symbols[:-1] >= 0) & (symbols[1:] >= 0)
        base = N_SYMBOLS + len(rules)
        pairs = np.where(inside, symbols[:-1] * base + symbols[1:], -1)
        values, counts = np.unique(pairs[inside], return_counts=True)
        if not len(values) or counts.max() < max(2, len(symbols) // RULE_ONE_IN):
            break
        left, right = divmod(int(values[np.argmax(counts)]), base)
        at = np.flatnonzero(pairs == left * base + right)
        if left == right:  # in a run of equal symbols, take every other pair
            run = np.cumsum(np.append(True, np.diff(at) > 1))
            at = at[(at - at[np.searchsorted(run, run)]) % 2 == 0]
        rules.append((left, right))
        symbols[at] = base
        symbols = np.delete(symbols, at + 1)
    ends = np.flatnonzero(symbols == -1)
    return [part[part >= 0] for part in np.split(symbols, ends[:-1] + 1)], rules


def cheapest_edits(sequences: Iterable[bytes]) -> dict[bytes, tuple[int, str]]:
    """Per distinct sequence of symbols, the least cost and the letters of its edits in order.

    ``K`` keeps a turn, ``R`` gives it the role expected next, ``D`` deletes it
    and ``I`` inserts the turn expected next. Of equally cheap edits, those
    whose letters sort first are taken.
    """
    distinct = sorted(set(sequences) - {b""})
    found = {b"": (0, "")}
    if not distinct:
        return found
    shortened, rules = compress(distinct)
    tables = list(TURNS)
    for left, right in rules:
        tables.append(_combine(tables[left], tables[right]))
    for sequence, short in zip(distinct, shortened):
        parts = [*(tables[s] for s in short), INSERTIONS]
        while len(parts) > 1:  # in pairs, so that letters are copied a few times only
            parts = [_combine(*parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        found[sequence] = min(parts[0][NOTHING, end] for end in (NOTHING, ASSISTANT) if (NOTHING, end) in parts[0])
    return found
