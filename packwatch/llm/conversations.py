"""Repair of the order of roles in conversations, at the least cost."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What a conversation may be: an optional system turn, then pairs of user and assistant.
#: A state is what the turns so far end with: nothing, system, user, or a whole pair.
EMPTY, SYSTEM, USER, PAIR = range(4)
STATES = 4
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Higher than any cost.
NEVER = 1 << 40
ROLES = {USER: "user", PAIR: "assistant"}
#: What can be done at a turn, in ASCII order: inserts, then keep, rerole or delete it.
#: The last three are what can follow the last turn.
ACTIONS = sorted(f"{'I' * n}{edit}" for n in range(3) for edit in "DKR")
CLOSINGS = ["", "I", "II"]
BLANK, DUPLICATE, CUT, FINE = range(4)
FAULTS = ["blank", "duplicate", "truncated"]
#: Turns repaired together.
TURNS_AT_ONCE = 1 << 16
LEGAL = {"su", "ua", "au"}

RESULT = (
    "conv_id {}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired array<struct<role: string, text: string>>"
)


def following(state: int, initial: str) -> int | None:
    """The state after a turn of a role with this initial, if it may come next."""
    if initial == "s":
        return SYSTEM if state == EMPTY else None
    if initial == "u":
        return USER if state != USER else None
    return PAIR if initial == "a" and state == USER else None


def _edge(initial: str, fault: int) -> tuple[np.ndarray, np.ndarray]:
    """Cost and action of the best edit of one turn between any two states."""
    cost, action = np.full((STATES, STATES), NEVER), np.zeros((STATES, STATES), np.int64)
    for rank, name in enumerate(ACTIONS):
        for start in range(STATES):
            state, edit = start, name[-1]
            for _ in name[:-1]:
                state = PAIR if state == USER else USER
            price = INSERT * (len(name) - 1) + {"D": DELETE, "K": 0, "R": REROLE}[edit]
            if edit != "D":
                state = following(state, initial if edit == "K" else "a" if state == USER else "u")
                price += TRUNCATED * (fault == CUT)
                if fault in (BLANK, DUPLICATE) or state is None:
                    continue
            if price < cost[start, state]:
                cost[start, state], action[start, state] = price, rank
    return cost, action


def _closing() -> tuple[np.ndarray, np.ndarray]:
    cost, action = np.full((STATES, STATES), NEVER), np.zeros((STATES, STATES), np.int64)
    for start, inserts in ((EMPTY, 0), (PAIR, 0), (USER, 1), (SYSTEM, 2)):
        cost[start, PAIR], action[start, PAIR] = INSERT * inserts, inserts
    return cost, action


INITIALS = "sua?"
EDGES = [_edge(initial, fault) for initial in INITIALS for fault in range(4)] + [_closing()]
EDGE_COST, EDGE_ACTION = (np.stack(part) for part in zip(*EDGES, strict=True))
END = len(EDGES) - 1
NO_TURN = np.where(np.eye(STATES, dtype=bool), 0, NEVER)


def best_edits(kinds: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cheapest path through each conversation: its cost, and the state
    before and after every turn as a pair.

    ``kinds`` has an index into ``EDGES`` for every turn, and ``END`` after the
    last one of each conversation; ``lengths`` counts both.  Each turn adds one
    action to the audit, so all paths over the same turns are compared action by
    action.  Spans of 1, 2, 4, ... turns are joined in pairs.  For any two states
    at its ends, a span has the least cost, and the rank of the least audit
    among those of that cost.  The state in the middle of each joined span leads
    back to the single turns.
    """
    cost, rank = EDGE_COST[kinds], EDGE_ACTION[kinds]
    levels = []
    while lengths.max() > 1:
        halves = (lengths + 1) // 2
        first = np.repeat(np.cumsum(lengths) - lengths - 2 * (np.cumsum(halves) - halves), halves) + 2 * np.arange(halves.sum())
        alone = np.zeros(len(first), bool)
        alone[np.cumsum(halves) - 1] = lengths % 2 == 1
        second = np.where(alone, first, first + 1)
        after_cost = np.where(alone[:, None, None], NO_TURN, cost[second])
        after_rank = np.where(alone[:, None, None], 0, rank[second])
        # Axes: span, first state, middle state, last state.
        total = np.minimum(cost[first][:, :, :, None] + after_cost[:, None], NEVER)
        audit = rank[first][:, :, :, None] * 16 + after_rank[:, None]
        middle = (total * 256 + audit).argmin(axis=2)
        pick = lambda values, at=middle: np.take_along_axis(values, at[:, :, None], axis=2)[:, :, 0]
        cost, audit = pick(total), pick(audit).reshape(-1, STATES * STATES)
        possible = (cost < NEVER).reshape(-1, STATES * STATES)
        # How many possible audits of the span are smaller; equal ones share a rank.
        smaller = (audit[:, None, :] < audit[:, :, None]) & possible[:, None, :]
        rank = smaller.sum(axis=2).reshape(-1, STATES, STATES)
        levels.append((first, second, alone, middle, len(alone)))
        lengths = halves
    states = np.tile([EMPTY, PAIR], (len(lengths), 1))
    least = cost[:, EMPTY, PAIR]
    for first, second, alone, middle, n in reversed(levels):
        between = middle[np.arange(n), states[:, 0], states[:, 1]]
        below = np.zeros((int(second[-1]) + 1, 2), np.int64)
        below[second] = np.stack([between, states[:, 1]], axis=1)
        below[first] = np.stack([states[:, 0], between], axis=1)
        states = below
    return least, states


def last_sign(text: str) -> str:
    return text.rstrip(" \t\n\r\x0b\x0c")[-1:]


class _Turns:
    """Conversations gathered until there are enough turns to repair them together."""

    def __init__(self) -> None:
        self.found: list[tuple] = []
        self.kinds: list[int] = []

    def add(self, conv_id: object, turns: list[int | None], roles: list[str], texts: list[str]) -> None:
        known = {turn for turn in turns if turn is not None}
        counts, seen = [0, 0, 0, 0], set()
        for role, text in zip(roles, texts, strict=True):
            sign = last_sign(text)
            fault = BLANK if not sign else DUPLICATE if (role, text) in seen else FINE if sign in ".!?" else CUT
            seen.add((role, text))
            counts[fault] += 1
            self.kinds.append(4 * (INITIALS.find(role[:1]) if role[:1] in "sua" and role else 3) + fault)
        self.kinds.append(END)
        initials = [role[:1] for role in roles]
        illegal = sum(one + other not in LEGAL for one, other in zip(initials, initials[1:], strict=False))
        gaps = max(known) - min(known) + 1 - len(known) if known else 0
        self.found.append((conv_id, gaps, *counts[:3], illegal, roles, texts))

    def repaired(self) -> Iterator[tuple]:
        lengths = np.array([len(found[-1]) + 1 for found in self.found])
        costs, states = best_edits(np.array(self.kinds), lengths)
        actions = EDGE_ACTION[self.kinds, states[:, 0], states[:, 1]].tolist()
        before, start = states[:, 0].tolist(), 0
        for (conv_id, *counts, roles, texts), cost in zip(self.found, costs.tolist(), strict=True):
            audit, turns = [], []
            for i in range(len(roles) + 1):
                state = before[start + i]
                action = ACTIONS[actions[start + i]] if i < len(roles) else CLOSINGS[actions[start + i]]
                audit.append(action)
                for edit in action:
                    if edit == "D":
                        continue
                    state = following(state, roles[i][:1]) if edit == "K" else PAIR if state == USER else USER
                    role = roles[i] if edit == "K" else ROLES[state]
                    turns.append({"role": role, "text": "" if edit == "I" else texts[i]})
            start += len(roles) + 1
            yield conv_id, *counts, cost, "".join(audit), turns


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults of every conversation and its cheapest repair, from rows with
    ``conv_id``, ``turn``, ``role`` and ``text``.

    The repaired roles are an optional system turn and then pairs of user and
    assistant, told apart by their first letters.  Keeping a turn costs nothing,
    a new role 1, deleting 2 and inserting an empty turn 5; keeping a truncated
    turn costs 5 more, and blank or duplicate ones have to go.  ``audit`` has the
    initials of the edits (Delete, Insert, Keep, Rerole); of equally cheap repairs
    the one with the smallest audit is taken.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours that may not
    follow each other.  Each turn counts for its first fault: ``blank``,
    ``duplicate`` (role and text seen before), ``truncated`` (no ``.``, ``!`` or
    ``?`` at the end).  Turns are ordered by ``turn`` with NULL first, then by
    role and text.  A NULL role or text counts as one space.  Rows without a
    ``conv_id`` form one conversation.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, open_rows, last, kind = _Turns(), [], None, pa.null()
        for batch in batches:
            kind = batch.schema.field("conv_id").type
            columns = [batch.column(name).to_pylist() for name in ("conv_id", "turn", "role", "text")]
            for conv_id, *row in zip(*columns, strict=True):
                if open_rows and conv_id != last:
                    waiting.add(last, *map(list, zip(*open_rows, strict=True)))
                    open_rows = []
                    if len(waiting.kinds) > TURNS_AT_ONCE:
                        yield results(waiting, kind)
                        waiting = _Turns()
                last = conv_id
                open_rows.append(row)
        if open_rows:
            waiting.add(last, *map(list, zip(*open_rows, strict=True)))
        if waiting.found:
            yield results(waiting, kind)

    def results(waiting: _Turns, kind: pa.DataType) -> pa.RecordBatch:
        rows = list(zip(*waiting.repaired(), strict=True))
        kinds = [kind, *[pa.int64()] * 6, pa.string(), pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))]
        return pa.record_batch([pa.array(c, k) for c, k in zip(rows, kinds, strict=True)], names)

    names = ["conv_id", "gaps", *FAULTS, "illegal", "cost", "audit", "repaired"]
    space = F.lit(" ")
    plain = turns.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    return (
        plain.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(run, RESULT.format(turns.schema["conv_id"].dataType.simpleString()))
    )
