"""Property test: the Spark parser against a plain-Python reading of the same line rules."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.helpers import lines_frame
from uptimekit.sources import trace_text

SEPARATORS = [" ", "  ", "\t", " \t", "\r", "\x0b", "\x0c", "\xa0"]
# Token alphabet, made up for the test: valid numbers and deliberately malformed ones.
TOKENS = ["0", "1", "01", "1.0", "ON", "-1", "500123456", "+42", "-7", "abc", "0x1F", "NaN",
          "Infinity", "12:30:00", "1,5", "1.5e+09", ".5", "7.", "1e400", "99999999999999999999",
          "1211524407.906", "٥", "#", ""]


def _long(tok):
    if re.fullmatch(r"[+-]?[0-9]+", tok):
        v = int(tok)
        if -(2**63) <= v < 2**63:
            return v
    return None


def _seconds(tok):
    if not re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?", tok):
        return None
    v = float(tok)
    if not math.isfinite(v):
        return None
    t = math.trunc(v)
    return t if -(2**63) <= t < 2**63 else None


def reference_reason(line):
    if line.startswith("#"):
        return "comment", None
    if all(ord(c) <= 0x20 for c in line):
        return "blank", None
    tok = re.split(r"[ \t\n\r\x0b\x0c]+", line)
    if len(tok) < 5 or tok[4] == "":
        return "short", None
    node, start, end = _long(tok[1]), _seconds(tok[3]), _seconds(tok[4])
    if node is None:
        return "bad_id", None
    if start is None:
        return "bad_start", None
    if end is None:
        return "bad_end", None
    return None, (node, tok[2], start, end)


line_strategy = st.builds(
    lambda lead, parts, seps, tail: lead + "".join(p + s for p, s in zip(parts, seps)) + tail,
    st.sampled_from(["", " ", "\t"]),
    st.lists(st.sampled_from(TOKENS), min_size=0, max_size=7),
    st.lists(st.sampled_from(SEPARATORS), min_size=7, max_size=7),
    st.sampled_from(["", " ", "\r", "\t "]),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line_strategy, min_size=50, max_size=120))
def test_parser_matches_plain_reading(spark, lines):
    df = lines_frame(spark, lines)
    kept = {r.line_no: (r.node_id, r.event_type, r.start_s, r.end_s)
            for r in trace_text.parse_trace(df).collect()}
    skipped = {r.line_no: r.reason for r in trace_text.quarantine_trace_lines(df).collect()}
    assert set(kept) | set(skipped) == set(range(1, len(lines) + 1))
    assert not set(kept) & set(skipped)
    for i, line in enumerate(lines, start=1):
        reason, event = reference_reason(line)
        if reason is None:
            assert kept.get(i) == event, line
        else:
            assert skipped.get(i) == reason, line
