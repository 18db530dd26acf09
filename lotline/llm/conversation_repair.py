"""Repair of conversations into turns of user and assistant, with the cheapest edits.

A sound conversation is empty, or one system message at most and then user and assistant in turn, the
assistant last. Each message is kept (K), given the other role (R) or deleted (D), and empty messages may be
inserted (I) anywhere. The letters of a conversation's edits, in order, are its audit; of all cheapest
repairs, the one with the first audit in ASCII order counts.

Costs are summed from a conversation's end, which leaves a graph of the steps that some cheapest repair
takes. Its nodes are then ranked by the first 1, 2, 4, ... letters of the audits that start there: the rank
of twice as many letters is the pair of a node's rank and the best rank that these letters lead to. Pointers
to that best node, one for each doubling, unfold the audit from the first message.

A conversation's rows meet in one task, as its audit and its digest are single values that depend on all of
them in order. They stream through it: some bytes are held for each message, never its text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.llm.tables import settle

KEEP, RELABEL, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
WHITE = " \t\n\x0b\f\r"
# States after a message: none yet, system, user, assistant; and the state that a new message must lead to.
NONE, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
# Conversations are ranked together until they have this many messages.
MESSAGES = 20_000
PLAN = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _kept_state(state: int, role: int) -> int | None:
    """The state after a message that keeps its role; None where that role may not follow."""
    return role if role == NEXT[state] or (state == NONE and role == SYSTEM) else None


def cheapest_steps(roles: list[int], faulty: list[bool], cut_off: list[bool]) -> tuple[int, list[tuple[int, int, int]]]:
    """The least cost and the steps (from, letter, to) of all cheapest repairs; node 4 i + s is state s before message i."""
    # Behind the last message, a system message lacks two more and a user message one.
    after = [0, 2 * INSERT, INSERT, 0]
    costs = [after]
    for role, bad, cut in zip(reversed(roles), reversed(faulty), reversed(cut_off)):
        now = []
        for state in range(4):
            best = DELETE + after[state]
            if not bad:
                extra = CUT_OFF if cut else 0
                best = min(best, RELABEL + extra + after[NEXT[state]])
                kept = _kept_state(state, role)
                if kept is not None:
                    best = min(best, KEEP + extra + after[kept])
            now.append(best)
        user, assistant = now[USER], now[ASSISTANT]
        now[USER], now[ASSISTANT] = min(user, INSERT + assistant), min(assistant, INSERT + user)
        now[NONE], now[SYSTEM] = min(now[NONE], INSERT + now[USER]), min(now[SYSTEM], INSERT + now[USER])
        costs.append(now)
        after = now
    costs.reverse()
    steps, states = [], {NONE}
    for i, here in enumerate(costs):
        todo, later = list(states), set()
        while todo:
            state = todo.pop()
            new = NEXT[state]
            if here[state] == INSERT + here[new]:
                steps.append((4 * i + state, ord("I"), 4 * i + new))
                if new not in states:
                    states.add(new)
                    todo.append(new)
            if i == len(roles):
                continue
            after, extra = costs[i + 1], CUT_OFF if cut_off[i] else 0
            ways = [("D", state, DELETE)]
            if not faulty[i]:
                ways.append(("R", new, RELABEL + extra))
                kept = _kept_state(state, roles[i])
                if kept is not None:
                    ways.append(("K", kept, KEEP + extra))
            for letter, to, price in ways:
                if here[state] == price + after[to]:
                    steps.append((4 * i + state, ord(letter), 4 * i + 4 + to))
                    later.add(to)
        states = later
    return costs[0][NONE], steps


def least_paths(tails: np.ndarray, letters: np.ndarray, heads: np.ndarray, starts: np.ndarray) -> list[bytes]:
    """The first sequence of letters, in byte order, on the steps from each start to a node without steps.

    Every way from a start must end; a node may have several steps with the same letter.
    """
    nodes, place = np.unique(np.concatenate([tails, heads, starts]), return_inverse=True)
    tail, head, start = np.split(place, [len(tails), len(tails) + len(heads)])
    first = np.full(len(nodes), 256)
    np.minimum.at(first, tail, letters)
    first[first == 256] = 0
    keep = letters == first[tail]
    ends = np.flatnonzero(first == 0)
    # All nodes that a node's first letters may lead to, sorted by node; a node without steps leads to itself.
    tail, head = np.concatenate([tail[keep], ends]), np.concatenate([head[keep], ends])
    rank, pointers = first, []
    while True:
        order = np.lexsort((rank[head], tail))
        tail, head = tail[order], head[order]
        begin = np.searchsorted(tail, np.arange(len(nodes)))
        pointers.append(head[begin])
        best = rank[head[begin]]
        if not best.any():
            break
        keep = rank[head] == best[tail]
        tail, head = tail[keep], head[keep]
        begin = np.searchsorted(tail, np.arange(len(nodes) + 1))
        count = (begin[1:] - begin[:-1])[head]
        at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(begin[head], count)
        pairs = np.unique(np.repeat(tail, count) * len(nodes) + head[at])
        tail, head = pairs // len(nodes), pairs % len(nodes)
        rank = np.unique(rank * (rank.max() + 1) + best, return_inverse=True)[1]
    path, owner = start, np.arange(len(start))
    for pointer in reversed(pointers):
        path, owner = np.column_stack([path, pointer[path]]).ravel(), np.repeat(owner, 2)
        going = first[path] > 0
        path, owner = path[going], owner[going]
    cuts = np.searchsorted(owner, np.arange(len(start) + 1)).tolist()
    out = first[path].astype(np.uint8).tobytes()
    return [out[a:b] for a, b in zip(cuts, cuts[1:])]


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """The rows of each conversation, from batches in the order of their first column."""
    held, last = [], None
    for batch in batches:
        ids = batch.column(0).to_numpy()
        cuts = np.flatnonzero(ids[1:] != ids[:-1]) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(ids)]):
            if a == b:
                continue
            if held and ids[a] != last:
                yield last, pa.Table.from_batches(held)
                held = []
            last = int(ids[a])
            held.append(batch.slice(a, b - a))
    if held:
        yield last, pa.Table.from_batches(held)


def plan_repairs(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cost and audit of each conversation; columns as in ``PLAN``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, tails, letters, heads, starts, size = [], [], [], [], [], 0

        def report() -> pa.RecordBatch:
            audits = least_paths(*(np.array(x, dtype=np.int64) for x in (tails, letters, heads, starts)))
            columns = [*zip(*rows), [a.decode() for a in audits]]
            return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:-1]), pa.array(columns[-1], pa.string())],
                                              names=[c.split()[0] for c in PLAN.split(", ")])

        for conversation, table in _groups(batches):
            table = table.filter(table.column("role").is_valid())
            turn = table.column("turn").drop_null().to_numpy()
            role, text, blank, cut = (table.column(c).to_numpy() for c in ("role", "message", "blank", "cut"))
            seen = np.ones(len(role), dtype=bool)
            seen[np.unique(text, return_index=True)[1]] = False
            duplicate = seen & ~blank
            cut = cut & ~blank & ~seen
            legal = (role[1:] == np.array(NEXT)[role[:-1]]) & (role[:-1] != NONE)
            gaps = int(turn.max() - turn.min()) + 1 - len(np.unique(turn)) if len(turn) else 0
            cost, steps = cheapest_steps(role.tolist(), (blank | duplicate).tolist(), cut.tolist())
            base = 4 * (size + len(rows))
            starts.append(base)
            for tail, letter, head in steps:
                tails.append(base + tail)
                letters.append(letter)
                heads.append(base + head)
            rows.append((conversation, gaps, int(blank.sum()), int(duplicate.sum()), int(cut.sum()), int((~legal).sum()), cost))
            size += len(role)
            if size + len(rows) > MESSAGES:
                yield report()
                rows, tails, letters, heads, starts, size = [], [], [], [], [], 0
        if rows:
            yield report()

    bare = F.rtrim("text", F.lit(WHITE))
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(NONE)
    present = F.col("text").isNotNull()
    ids = conversations.select("conv_id").distinct()
    return (messages.unionByName(ids, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "turn", F.when(present, role).alias("role"), F.xxhash64("role", "text").alias("message"),
                    F.coalesce(bare == "", F.lit(False)).alias("blank"),
                    F.coalesce(~F.right(bare, F.lit(1)).isin(".", "!", "?"), F.lit(False)).alias("cut"))
            .mapInArrow(run, PLAN))


def replay(messages: DataFrame, plans: DataFrame, schema: str,
           collect: Callable[[int, Iterator[tuple[str, str]]], Iterator[tuple]]) -> DataFrame:
    """Run ``collect(conversation, repaired)`` over each conversation's repaired (role, text) pairs, in order.

    It yields rows of ``schema``. Messages are read once, as a stream, after the audit that says what becomes of them.
    """
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*(c.to_pylist() for c in batch.columns))

        source = rows()
        ahead = next(source, None)

        def repaired(conversation: int, audit: str) -> Iterator[tuple[str, str]]:
            nonlocal ahead
            state = NONE
            for letter in audit:
                role, text = None, ""
                if letter != "I":
                    _, _, role, text = ahead
                    ahead = next(source, None)
                if letter == "D":
                    continue
                if letter == "K":
                    state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
                else:
                    state = NEXT[state]
                    role = ROLES[state]
                yield role, text

        ready, size = [], 0
        while ahead is not None:
            conversation, audit, _, _ = ahead
            ahead = next(source, None)
            for row in collect(conversation, repaired(conversation, audit)):
                ready.append(row)
                size += sum(len(v) for v in row if isinstance(v, str))
                if len(ready) == 10_000 or size > 4_000_000:
                    yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in ready])
                    ready, size = [], 0
        if ready:
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in ready])

    return (messages.unionByName(plans.select("conv_id", "audit"), allowMissingColumns=True).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "text")
            .select("conv_id", "audit", "role", "text").mapInArrow(run, schema))


def _prepared(messages: DataFrame) -> DataFrame:
    return messages.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def repair_conversations(messages: DataFrame) -> DataFrame:
    """(conv_id, place, role, text): the repaired conversations of (conv_id, turn, role, text), from place 0.

    Messages stand in the order of their turn, null turns first, then of role and text. A message without
    text but white space, or equal to an earlier one in role and text, is deleted; one that does not end in
    a full stop, question or exclamation mark is cut off and costs extra unless deleted. Roles count by their
    first letter. Null roles and texts are empty; rows without a conv_id are left out. Conversations of which
    nothing is left have no rows.
    """
    messages = _prepared(messages)

    def collect(conversation: int, repaired: Iterator[tuple[str, str]]) -> Iterator[tuple]:
        for place, (role, text) in enumerate(repaired):
            yield conversation, place, role, text

    return replay(messages, plan_repairs(messages, messages), "conv_id long, place long, role string, text string", collect)


def audit_conversations(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each conversation's faults, cost and audit, and the SHA-256 of its repaired ``role:text`` lines.

    There is a row for every conv_id of ``conversations`` or ``messages``. Messages are read as in
    ``repair_conversations``. ``gaps`` counts the turns missing between the first and the last, ``illegal``
    the neighbours whose roles may not follow each other. Each message has one fault at most: blank before
    duplicate before truncated.
    """
    messages = _prepared(messages)
    plans = settle(plan_repairs(messages, conversations.filter("conv_id is not null")))

    def collect(conversation: int, repaired: Iterator[tuple[str, str]]) -> Iterator[tuple]:
        digest = sha256()
        for place, (role, text) in enumerate(repaired):
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield conversation, digest.hexdigest()

    return plans.join(replay(messages, plans, "conv_id long, repaired_sha256 string", collect), "conv_id")
