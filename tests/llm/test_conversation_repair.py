"""Repaired conversations against a search over all edits. The chat turns are made up for these tests."""

from __future__ import annotations

import random
import re
from functools import cache
from hashlib import sha256

import numpy as np
import pytest

from lotline.llm.conversation_repair import audit_conversations, least_paths, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit string, cost string"


def cheapest(rows):
    """(cost, audit, repaired lines) by trying every edit at every place, two inserts in a row at most."""
    faults, seen = [], set()
    for role, text in rows:
        last = text.rstrip(" \t\n\x0b\f\r")[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else "")
        seen.add((role, text))

    @cache
    def best(i, roles, inserts):
        tail = roles[-1:]
        found = [(0, "", ())] if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles) else []

        def go(letter, cost, role, text, step):
            whole = roles + role[:1]
            if re.fullmatch("s?(ua)*u?", whole):
                # The past only matters by its last role, and by whether anything came before.
                rest = best(i + step, {"s": "s", "u": "u", "a": "ua"}.get(role[:1], roles) if role else roles, 0 if step else inserts + 1)
                if rest:
                    found.append((cost + rest[0], letter + rest[1], ((f"{role}:{text}",) if role else ()) + rest[2]))

        if inserts < 2:
            for role in ("user", "assistant"):
                go("I", 5, role, "", 0)
        if i < len(rows):
            role, text = rows[i]
            go("D", 2, "", "", 1)
            if faults[i] not in ("blank", "duplicate"):
                extra = 5 if faults[i] else 0
                go("K", extra, role, text, 1)
                for other in ("user", "assistant"):
                    go("R", 1 + extra, other, text, 1)
        return min(found, default=None)

    return best(0, "", 0), faults


def made_up_conversations():
    rng = random.Random(9)
    out = {}
    for c in range(150):
        rows = [(rng.choice([None, *range(12)]), rng.choice(["user", "assistant", "system", "user", "assistant", "tool"]),
                 rng.choice(["Yes.", "No!", "So what?", "and then", " \n", "", "One. Two", "Fine.\n"])) for _ in range(rng.randint(1, 8))]
        out[c] = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    return out


def test_audits_equal_a_search_over_all_edits(spark):
    conversations = made_up_conversations()
    rows = [(c, *r, "clash", "clash") for c, messages in conversations.items() for r in messages]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    ids = spark.createDataFrame([(c,) for c in range(152)], "conv_id long")
    got = {r.conv_id: r for r in audit_conversations(df, ids).collect()}
    assert sorted(got) == list(range(152))
    pairs = {"su", "ua", "au"}
    for c, r in got.items():
        messages = conversations.get(c, [])
        (cost, audit, lines), faults = cheapest([m[1:] for m in messages])
        turns = {m[0] for m in messages} - {None}
        initials = "".join(m[1][0] for m in messages)
        assert (r.cost, r.audit) == (cost, audit), messages
        assert r.repaired_sha256 == sha256("\n".join(lines).encode()).hexdigest()
        assert (r.blank, r.duplicate, r.truncated) == tuple(faults.count(f) for f in ("blank", "duplicate", "truncated"))
        assert r.illegal == sum(a + b not in pairs for a, b in zip(initials, initials[1:]))
        assert r.gaps == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
    repaired = {}
    for r in sorted(repair_conversations(df).collect(), key=lambda r: (r.conv_id, r.place)):
        repaired.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert all(tuple(repaired.get(c, ())) == cheapest([m[1:] for m in messages])[0][2] for c, messages in conversations.items())


def test_first_path_where_steps_share_letters():
    rng = random.Random(2)
    for _ in range(60):
        n = rng.randint(2, 14)
        steps = [(a, b, rng.choice(b"ab")) for a in range(n - 1) for b in range(a + 1, n) if rng.random() < .4 or b == a + 1]

        @cache
        def first(node):
            return min((bytes([letter]) + first(b) for a, b, letter in steps if a == node), default=b"")

        tails, heads, letters = (np.array(x) for x in zip(*steps))
        assert least_paths(tails, letters, heads, np.arange(n)) == [first(v) for v in range(n)]


def test_null_ids_no_rows_and_a_long_conversation(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert audit_conversations(none, none).collect() == [] and repair_conversations(none).collect() == []
    df = spark.range(30_000).selectExpr("1L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat(id, '.') as text")
    df = df.unionByName(spark.createDataFrame([(None, 1, "user", "Lost.")], "conv_id long, turn long, role string, text string"))
    row, = audit_conversations(df, df).collect()
    assert (row.conv_id, row.cost, row.audit) == (1, 0, "K" * 30_000)


@pytest.mark.parametrize("role, text", [(None, "Yes."), ("user", None)])
def test_nulls_are_empty(spark, role, text):
    df = spark.createDataFrame([(5, 1, role, text)], "conv_id long, turn long, role string, text string")
    row, = audit_conversations(df, df).collect()
    assert (row.audit, row.cost, row.repaired_sha256) == ("D", 2, sha256(b"").hexdigest())
