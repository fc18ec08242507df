"""Repair the order of speakers in conversations at the least cost.

A conversation should be empty, or an optional system turn followed by pairs of a
user's and an assistant's turn.  By the first letters of the roles, that is one of the
targets ``""``, ``ua``, ``uaua`` ..., ``sua``, ``suaua`` ...  Turns are aligned with
each target that can be the cheapest, by the edit distance of Wagner and Fischer:

* K, keep a turn as it is: free
* R, give a turn the role ``user`` or ``assistant``: 1
* D, delete a turn: 2; blank and repeated turns must go
* I, insert an empty turn of ``user`` or ``assistant``: 5
* a truncated turn that stays costs 5 more

All targets end alike, so one table by turns left and letters left serves all of them.
Only a band of it is filled, as Ukkonen does: a way that is off the diagonal by k needs
at least k more deletions or insertions, so it can't beat a repair that costs less.  The
band starts narrow and doubles until the best repair fits in it.  Of equally cheap
repairs, the one whose letters come first in the alphabet is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

WHITE_SPACE = " \t\n\v\f\r"
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
NEVER = 1 << 30
ROLES = {"u": "user", "a": "assistant"}
ALTERNATING = {"su", "ua", "au"}

RESULT = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


def faults(roles: list[str], texts: list[str]) -> str:
    """One letter for each turn: b(lank), d(uplicate), t(runcated) or a full stop for none."""
    found, seen = [], set()
    for turn in zip(roles, texts, strict=True):
        said = turn[1].rstrip(WHITE_SPACE)
        found.append("b" if not said else "d" if turn in seen else "t" if said[-1] not in ".!?" else ".")
        seen.add(turn)
    return "".join(found)


class Alignment:
    """Costs of aligning the last turns with the last letters of ``...uaua``, within a band.

    ``rows[i][below + d]`` is the least cost of the turns from ``i`` on, of which there are
    r, with the last ``r + d`` letters.
    """

    def __init__(self, initials: list[str], found: str, limit: int):
        self.n, self.limit, self.below = len(initials), limit, limit // DELETE
        offsets = np.arange(-self.below, limit // INSERT + 1)
        inserted = INSERT * np.arange(len(offsets))
        self.rows = [np.where(offsets < 0, NEVER, INSERT * offsets)]
        # What it costs to have a turn as the letter at an even or odd place from the end.
        self.stay = [
            (NEVER, NEVER) if fault in "bd" else tuple((initial != x) * REROLE + (fault == "t") * TRUNCATED for x in "ua")
            for initial, fault in zip(initials, found, strict=True)
        ]
        for left, stay in enumerate(reversed(self.stay), 1):
            after = self.rows[-1]
            best = after + np.where((offsets + left) % 2 == 0, *stay)
            best[:-1] = np.minimum(best[:-1], after[1:] + DELETE)
            best = np.minimum.accumulate(np.where(offsets < -left, NEVER, best) - inserted) + inserted
            self.rows.append(np.minimum(np.where(offsets < -left, NEVER, best), NEVER))
        self.rows.reverse()

    def cost(self, turn: int, letters: int) -> int:
        at = letters - (self.n - turn) + self.below
        return int(self.rows[turn][at]) if letters >= 0 and 0 <= at < len(self.rows[turn]) else NEVER

    def lengths(self, turn: int, least: int) -> range:
        """The even numbers of letters, ``least`` or more, that the band holds for the turns from ``turn`` on."""
        left = self.n - turn
        first = max(least, left - self.below)
        return range(first + first % 2, left + self.limit // INSERT + 1, 2)

    def trace(self, turn: int, letters: int, initials: list[str]) -> str:
        """The edits of the cheapest alignment that come first in the alphabet."""
        edits, cost = [], self.cost(turn, letters)
        while turn < self.n or letters:
            if turn < self.n and self.cost(turn + 1, letters) + DELETE == cost:
                edits.append("D")
                turn, cost = turn + 1, cost - DELETE
            elif letters and self.cost(turn, letters - 1) + INSERT == cost:
                edits.append("I")
                letters, cost = letters - 1, cost - INSERT
            else:
                edits.append("K" if initials[turn] == "ua"[letters % 2] else "R")
                cost -= self.stay[turn][letters % 2]
                turn, letters = turn + 1, letters - 1
        return "".join(edits)


def repair(initials: list[str], found: str) -> tuple[int, str]:
    """The least cost and its edits, for the first letters of the roles and the ``faults`` of the turns."""
    needed = DELETE * sum(fault in "bd" for fault in found)
    limit = needed + 2 * INSERT
    while True:
        table = Alignment(initials, found, limit)
        # Without a system turn, and with each turn that could be it; all before that one go.
        options = [(table.cost(0, letters), "", 0, letters) for letters in table.lengths(0, 0)]
        for i in range(min(len(initials), limit // DELETE + 1)):
            if initials[i] == "s" and found[i] not in "bd":
                first = DELETE * i + TRUNCATED * (found[i] == "t")
                options += [(first + table.cost(i + 1, n), "D" * i + "K", i + 1, n) for n in table.lengths(i + 1, 2)]
        best = min((option[0] for option in options), default=NEVER)
        if best <= limit:
            return best, min(start + table.trace(turn, n, initials) for cost, start, turn, n in options if cost == best)
        limit *= 2


def repaired_turns(roles: list[str], texts: list[str], edits: str) -> list[tuple[str, str]]:
    """The turns after the edits, as pairs of role and text."""
    turns, at = [], 0
    for edit in edits:
        role = "a" if turns and turns[-1][0].startswith("u") else "u"  # what the target has next
        if edit == "I":
            turns.append((ROLES[role], ""))
            continue
        if edit != "D":
            turns.append((roles[at] if edit == "K" else ROLES[role], texts[at]))
        at += 1
    return turns


def examine(turns: list[int | None], roles: list[str], texts: list[str]) -> tuple:
    """The ``RESULT`` for one conversation."""
    numbers = {t for t in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    initials, found = [role[:1] for role in roles], faults(roles, texts)
    illegal = sum(a + b not in ALTERNATING for a, b in zip(initials, initials[1:]))
    cost, edits = repair(initials, found)
    text = "\n".join(f"{role}:{said}" for role, said in repaired_turns(roles, texts, edits))
    digest = sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
    return gaps, found.count("b"), found.count("d"), found.count("t"), illegal, cost, edits, digest


def repair_conversations(rows: DataFrame) -> DataFrame:
    """One row for each ``conv_id``: counts of faults, and the cheapest repair.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` turns
    by their first fault; ``illegal`` neighbours that don't alternate.  ``cost``
    and ``audit`` are the repair, ``repaired_sha256`` the hash of its lines ``role:text``.

    ``rows`` needs ``conv_id``, ``turn``, ``role`` and ``text``.  Turns go by ``turn``, null
    first, then by role and text; null roles and texts count as one space.  A conversation is
    repaired in one task, as rows sorted by Spark.
    """
    ordered = (
        rows.select("conv_id", "turn", "role", "text").fillna(" ", ["role", "text"])
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    )
    names = ["conv_id", *[r.split()[0] for r in RESULT.split(", ")]]

    def examined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, done, current, held = None, [], None, ([], [], [])

        def results() -> pa.RecordBatch:
            columns = list(zip(*done, strict=True))
            types = [schema.field("conv_id").type, *[pa.int64()] * 6, pa.string(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        for batch in batches:
            schema = batch.schema
            for conversation, *turn in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                if held[0] and conversation != current:
                    done.append((current, *examine(*held)))
                    held = ([], [], [])
                current = conversation
                for values, value in zip(held, turn, strict=True):
                    values.append(value)
            if done:
                yield results()
                done.clear()
        if held[0]:
            done.append((current, *examine(*held)))
            yield results()

    return ordered.mapInArrow(examined, f"conv_id {dict(rows.dtypes)['conv_id']}, {RESULT}")
