"""Repair conversations with the fewest and cheapest edits, and say which edits those are.

A sound conversation is empty, or an optional system turn followed by pairs of
user and assistant turns.  Turns can be kept, given another role, deleted or
inserted.  Where a conversation stands is one of four states, so a way through
it is known by four costs at every turn.

Hirschberg's divide and conquer finds the edits without a table of all turns
and states: costs from the start and costs to the end meet in the middle, the
best state there splits the problem, and both halves are solved alike.  All
conversations of a batch are halved together, as NumPy arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs of the edits; a cut-off turn that stays costs REROLE_OR_INSERT more.
DELETE, REROLE_OR_INSERT = 4, 3
ROLES = ("user", "assistant")
#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.  The state that each role's initial leads to:
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
WHOLE = 3
SOUND, CUT, USELESS = range(3)
INITIALS = "sua"
#: A turn's kind is its initial's place in INITIALS (3 for any other) times 3 plus its fault; END stands behind the last turn.
END = 12
SPACE = " \t\n\v\f\r"
NEVER = 1 << 40


def _steps() -> tuple[np.ndarray, np.ndarray, list[str], np.ndarray, np.ndarray]:
    """The best edits that take one turn in, for each kind, state before and state after.

    Returns their cost, their place among those from the same state in the order
    of their initials, the initials, and what they put out: how many turns, and
    each one's role (a place in ROLES; 2: its own) with 4 added if it has the
    turn's text.
    """
    cost, letters = np.full((END + 1, 4, 4), NEVER), np.full((END + 1, 4, 4), "", object)
    out = np.full((END + 1, 4, 4), None, object)
    for kind in range(END + 1):
        initial, fault = (INITIALS + "?")[kind // 3 % 4], kind % 3
        for begin in range(4):
            state, inserted = begin, []
            for _ in range(4):
                spent, found = REROLE_OR_INSERT * len(inserted), []
                if kind == END:
                    found += [(0, "", WHOLE, [])] if state in (0, WHOLE) else []
                else:
                    found.append((DELETE, "D", state, []))
                    if fault != USELESS:
                        more = REROLE_OR_INSERT * (fault == CUT)
                        found += [(more, "K", NEXT[state][initial], [2 + 4])] if initial in NEXT[state] else []
                        found += [(more + REROLE_OR_INSERT, "R", NEXT[state][role[0]], [i + 4]) for i, role in enumerate(ROLES) if role[0] in NEXT[state]]
                for price, letter, end, put in found:
                    new = spent + price, "I" * len(inserted) + letter
                    if new < (cost[kind, begin, end], letters[kind, begin, end]):
                        cost[kind, begin, end], letters[kind, begin, end] = new
                        out[kind, begin, end] = [*inserted, *put]
                role = next(i for i, role in enumerate(ROLES) if role[0] in NEXT[state])
                inserted.append(role)
                state = NEXT[state][ROLES[role][0]]
    order = np.argsort(np.argsort(np.where(cost < NEVER, letters, "~"), axis=2, kind="stable"), axis=2)
    puts = [x or [] for x in out.ravel()]
    return cost, order, list(letters.ravel()), np.array([len(x) for x in puts]), np.array([[*x, 0, 0, 0, 0, 0][:5] for x in puts])


COST, ORDER, LETTERS, N_OUT, OUT = _steps()


def _from_start(kinds: np.ndarray, begin: np.ndarray, end: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest cost from ``state`` at ``begin`` to each state at ``end``, and the order of the initials of those edits.

    Initials of different ways never start with one another, as each way takes in
    the same turns.  So the order of longer ways follows from that of their parts.
    """
    cost = np.where(np.arange(4) == state[:, None], 0, NEVER)
    rank = np.tile(np.arange(4), (len(state), 1))
    longest_first = np.argsort(begin - end, kind="stable")
    lengths = (end - begin)[longest_first]
    for step in range(lengths.max(initial=0)):
        on = longest_first[: np.searchsorted(-lengths, -step)]
        kind = kinds[begin[on] + step]
        ways = np.minimum(cost[on][:, :, None] + COST[kind], NEVER) * 4 + rank[on][:, :, None]
        via = ways.argmin(axis=1)
        cost[on] = np.take_along_axis(ways, via[:, None], 1)[:, 0] // 4
        place = np.take_along_axis(rank[on], via, 1) * 4 + ORDER[kind[:, None], via, np.arange(4)]
        rank[on] = np.argsort(np.argsort(np.where(cost[on] < NEVER, place, 99), axis=1, kind="stable"), axis=1)
    return cost, rank


def _to_end(kinds: np.ndarray, begin: np.ndarray, end: np.ndarray, state: np.ndarray) -> np.ndarray:
    """Lowest cost from each state at ``begin`` to ``state`` at ``end``."""
    cost = np.where(np.arange(4) == state[:, None], 0, NEVER)
    longest_first = np.argsort(begin - end, kind="stable")
    lengths = (end - begin)[longest_first]
    for step in range(lengths.max(initial=0)):
        on = longest_first[: np.searchsorted(-lengths, -step)]
        cost[on] = np.minimum((COST[kinds[end[on] - 1 - step]] + cost[on][:, None]).min(axis=2), NEVER)
    return cost


def cheapest_edits(kinds: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """For each turn, which edits of ``_steps`` take it in; ways of equal cost go by their initials, least first.

    Conversations are runs of ``kinds`` from ``begin`` to ``end``, each with END last.
    """
    edits = np.zeros(len(kinds), np.int64)
    first, last = np.zeros_like(begin), np.full_like(begin, WHOLE)
    while len(begin):
        single = end - begin == 1
        at = begin[single]
        edits[at] = (kinds[at] * 4 + first[single]) * 4 + last[single]
        begin, end, first, last = (x[~single] for x in (begin, end, first, last))
        middle = (begin + end) // 2
        cost, rank = _from_start(kinds, begin, middle, first)
        crossing = ((cost + _to_end(kinds, middle, end, last)) * 4 + rank).argmin(axis=1)
        begin, end, first, last = (np.concatenate(x) for x in ((begin, middle), (middle, end), (first, crossing), (crossing, last)))
    return edits


def _lists(lengths: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n = np.asarray(batch["turns"].value_lengths()).astype(np.int64)
        if not len(n):
            continue
        turns = batch["turns"].flatten()
        role, text = turns.field("role"), turns.field("text")
        conversation = np.repeat(np.arange(len(n)), n)

        def per_conversation(flags: np.ndarray, of: np.ndarray = conversation, count: int = len(n)) -> np.ndarray:
            return np.bincount(of[flags], minlength=count)

        initial = np.asarray(pc.fill_null(pc.index_in(pc.utf8_slice_codeunits(role, 0, 1), pa.array([*INITIALS])), 3)).astype(np.int64)
        trimmed = pc.utf8_rtrim(text, SPACE)
        blank = np.asarray(pc.equal(pc.binary_length(trimmed), 0)).astype(bool)
        same = [np.asarray(x.dictionary_encode().indices) for x in (text, role)] + [conversation]
        order = np.lexsort(same)
        seen = np.zeros(len(order), bool)
        seen[order[1:]] = np.logical_and.reduce([x[order[1:]] == x[order[:-1]] for x in same])
        seen &= ~blank
        cut = ~np.asarray(pc.is_in(pc.utf8_slice_codeunits(trimmed, -1), pa.array([".", "!", "?"]))).astype(bool) & ~blank & ~seen
        together = conversation[1:] == conversation[:-1]
        legal = np.isin(initial[:-1] * 4 + initial[1:], [INITIALS.index(a) * 4 + INITIALS.index(b) for a, b in ("su", "ua", "au")])

        end = np.cumsum(n + 1)
        kinds = np.full(end[-1], END)
        place = np.arange(len(conversation)) + conversation
        kinds[place] = initial * 3 + np.where(blank | seen, USELESS, np.where(cut, CUT, SOUND))
        edits = cheapest_edits(kinds, end - n - 1, end)

        put = N_OUT[edits]
        source = np.repeat(np.arange(len(edits)), put)
        what = OUT[edits[source], np.arange(len(source)) - np.repeat(np.cumsum(put) - put, put)]
        turn = source - np.repeat(np.arange(len(n)), np.add.reduceat(put, end - n - 1))
        new_text = pc.fill_null(text.take(pa.array(turn, mask=what < 4)), "")
        new_role = pa.concat_arrays([role, pa.array(ROLES, role.type)]).take(pa.array(np.where(what % 4 == 2, turn, len(role) + what % 4)))
        yield pa.RecordBatch.from_pydict({
            "conv_id": batch["conv_id"],
            "gaps": batch["gaps"],
            "blank": per_conversation(blank),
            "duplicate": per_conversation(seen),
            "truncated": per_conversation(cut),
            "illegal": per_conversation(together & ~legal, conversation[1:]),
            "cost": np.add.reduceat(COST.ravel()[edits], end - n - 1),
            "audit": pc.binary_join(_lists(n + 1, pa.array(LETTERS, pa.string()).take(pa.array(edits))), ""),
            "repaired": _lists(np.add.reduceat(put, end - n - 1), pa.StructArray.from_arrays([new_role, new_text], ["role", "text"])),
        })


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conv_id: its faults, the cheapest edits, and the repaired turns.

    gaps: numbers missing between the smallest and largest ``turn``, nulls ignored.
    blank, duplicate, truncated: turns by their first fault (no text; role and text
    seen earlier; no ``.``, ``!`` or ``?`` at the end).  illegal: neighbours whose
    roles don't follow each other.  cost and audit: the edits, by their initials, of
    Keep, Rerole, Delete, Insert.  repaired: array of (role, text).

    Turns go by ``turn``, null first, those of one number by role and text.  Null
    role or text counts as one blank, rows without conv_id are left out, and an
    empty table gives none.  A conversation's turns come together in one row, so
    the longest one has to fit in an executor; conversations don't wait for others.
    """
    turn = F.struct("turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    rows = conversations.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    numbers = F.array_distinct(F.array_compact("turns.turn"))
    gaps = F.when(F.size(numbers) > 0, F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers)).otherwise(0).cast("long")
    schema = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired array<struct<role: string, text: string>>"
    return rows.select("conv_id", gaps.alias("gaps"), "turns").mapInArrow(_repair, schema)
