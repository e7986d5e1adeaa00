"""Repairs against a search over all edits, on conversations made up for these tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from uptimekit.llm import conversation_repair, role_grammar
from uptimekit.llm.conversation_repair import audit_conversations, repair_conversations

SCHEMA = "conv_id long, turn int, role string, text string, audit int, id string"


def faults(turns):
    seen = set()
    for role, text in turns:
        last = re.findall(r"[^\x20\x09-\x0D]", text)[-1:]
        if not last:
            yield "blank"
        elif (role, text) in seen:
            yield "duplicate"
        else:
            yield "" if last[0] in ".!?" else "truncated"
        seen.add((role, text))


def plain_repair(turns):
    """Cheapest edits by a search that always extends the cheapest, then least, letters."""
    fault = list(faults(turns))
    heap = [(0, "", 0, ())]
    done = set()
    while heap:
        cost, letters, at, out = heapq.heappop(heap)
        initials = "".join(r[:1] or "?" for r, _ in out)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, letters, out
        state = (at, initials[-1:])
        # A later visit can only win by letters, which come out of the heap in order.
        if state in done or initials.count("s") > 1 or not re.fullmatch("s?(ua)*u?", initials):
            continue
        done.add(state)
        if letters[-2:] != "II":
            for role in ("user", "assistant"):
                heapq.heappush(heap, (cost + 5, letters + "I", at, (*out, (role, ""))))
        if at < len(turns):
            role, text = turns[at]
            heapq.heappush(heap, (cost + 2, letters + "D", at + 1, out))
            if fault[at] in ("", "truncated"):
                extra = 5 if fault[at] else 0
                heapq.heappush(heap, (cost + extra, letters + "K", at + 1, (*out, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 1 + extra, letters + "R", at + 1, (*out, (new, text))))
    raise AssertionError("no repair")


def plain_row(numbered):
    numbers = sorted({n for n, _, _ in numbered if n is not None})
    turns = [(r or "", t or "") for _, r, t in sorted(numbered, key=lambda x: (x[0] is not None, x[0] or 0, x[1] or "", x[2] or ""))]
    fault = list(faults(turns))
    cost, letters, out = plain_repair(turns)
    return (
        numbers[-1] - numbers[0] + 1 - len(numbers) if numbers else 0,
        *(fault.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])),
        cost,
        letters,
        hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest(),
    )


def made_up_conversations(n, seed):
    pick = random.Random(seed)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, "User", ""]
    texts = ["Yes.", "No!", "Why?", "cut", "  ", None, "Fine. \n", "ünï é", "Ok.\x00"]
    return {c: [(pick.choice([None, *range(12)]), pick.choice(roles), pick.choice(texts)) for _ in range(pick.randint(1, 9))] for c in range(n)}


def test_repairs_equal_a_search_over_all_edits(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "BLOCK_TURNS", 40)
    monkeypatch.setattr(conversation_repair, "OUTPUT_ROWS", 7)
    talks = made_up_conversations(300, 7)
    talks[None] = talks[0]
    frame = spark.createDataFrame([(c, *t, 0, "x") for c, turns in talks.items() for t in turns], SCHEMA)
    got = {r["conv_id"]: tuple(r)[1:] for r in audit_conversations(frame).collect()}
    assert got == {c: plain_row(turns) for c, turns in talks.items()}
    rows = sorted(repair_conversations(frame).where("conv_id is not null").collect())
    for c in range(300):
        lines = [f"{r['role']}:{r['text']}" for r in rows if r["conv_id"] == c]
        assert hashlib.sha256("\n".join(lines).encode()).hexdigest() == got[c][-1]


def test_long_sequences_cost_the_same_with_and_without_rules(monkeypatch):
    pick = random.Random(3)
    sequences = [bytes(pick.choices(range(9), k=k)) for k in (1, 2, 50, 400, 400)] + [b"\x01\x02" * 300, b"\x01" * 301]
    compressed = role_grammar.cheapest_edits(sequences)
    assert role_grammar.compress(sequences)[1]
    monkeypatch.setattr(role_grammar, "compress", lambda s: ([list(x) for x in s], []))
    assert role_grammar.cheapest_edits(sequences) == compressed


def test_very_long_conversation_and_texts(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "BUFFER_BYTES", 1 << 16)  # so that turns move to disk
    turns = [(7, k, ("user", "assistant")[k % 2], f"{k}." + "x" * 200 + ".", 0, "") for k in range(20_000)] + [(8, 0, "user", "y" * 3_000_000, 0, "")]
    rows = {r["conv_id"]: r for r in audit_conversations(spark.createDataFrame(turns, SCHEMA)).collect()}
    assert rows[7]["cost"] == 0 and rows[7]["audit"] == "K" * 20_000
    assert rows[7]["repaired_sha256"] == hashlib.sha256("\n".join(f"{t[2]}:{t[3]}" for t in turns[:-1]).encode()).hexdigest()
    assert (rows[8]["truncated"], rows[8]["audit"]) == (1, "D")


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert audit_conversations(empty).count() == repair_conversations(empty).count() == 0
