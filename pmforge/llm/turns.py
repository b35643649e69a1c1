"""Repairing conversations whose turns are lost, doubled, cut off or out of order.

A conversation should be an optional system turn and then pairs of a user and an
assistant turn. Its turns are aligned to that pattern at every length it can have
(Wagner-Fischer): a turn is kept, gets another role or is deleted, and missing
turns are inserted. The cheapest alignment wins.

The pattern of every length ends alike, so one table holds the costs of aligning
the later turns to the last roles of all patterns. Only a band of it is filled in
(Ukkonen): a simple repair, found first, says what the best one costs at most, and
so how many deletions and insertions it can have.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RELABEL, DELETE, TRUNCATED, INSERT = 1, 2, 5, 5
# Edits by their initials, in the order that decides between repairs of equal cost.
EDITS = "DIKR"
DELETED, INSERTED, KEPT, RELABELLED = range(4)
SPACE = " \t\n\v\f\r"
NEVER = 1 << 40


def first_faults(roles: list[str], texts: list[str]) -> list[str]:
    """The first fault of each turn: blank, duplicate or truncated, or an empty string."""
    faults, seen = [], set()
    for turn in zip(roles, texts):
        text = turn[1].rstrip(SPACE)
        faults.append("blank" if not text else "duplicate" if turn in seen else "truncated" if text[-1] not in ".!?" else "")
        seen.add(turn)
    return faults


def _simple_repair_cost(initials: str, faults: list[str]) -> int:
    """Cost of deleting every turn that is faulty or doesn't come next."""
    kept = 0
    for initial, fault in zip(initials, faults):
        kept += not fault and initial == "ua"[kept % 2]
    return DELETE * (len(initials) - kept + kept % 2)


@lru_cache(maxsize=1 << 16)
def align(initials: str, faults: tuple[str, ...]) -> tuple[int, str]:
    """Cost of the cheapest repair, and its edits by their initials; of equal ones, the first in the alphabet.

    ``initials`` are those of the turns' roles, one character each. Short conversations look alike in these,
    so most repairs are found once for many of them.
    """
    n = len(initials)
    limit = _simple_repair_cost(initials, faults)
    # Column d stands for the last (turns left + d) roles of the pattern, plus ``low``.
    low, high = limit // DELETE + 1, limit // INSERT + 1
    offset = np.arange(-low, high + 1)
    shift = INSERT * np.arange(len(offset))
    edits = np.zeros((n + 1, len(offset)), np.uint8)
    # The same with the system turn still to come before these roles.
    opening = np.zeros((n + 1, len(offset)), np.uint8)

    def with_insertions(cost: np.ndarray, roles: np.ndarray, row: np.ndarray) -> np.ndarray:
        cost = np.where(roles < 0, NEVER, cost)
        best = np.minimum.accumulate(cost - shift) + shift
        inserted = np.append(NEVER, best[:-1]) + INSERT
        # An insertion comes after a deletion in the alphabet, and before the others.
        row[(inserted <= best) & (row != DELETED) | (inserted < cost)] = INSERTED
        return best

    cost = with_insertions(np.where(offset == 0, 0, NEVER), offset, edits[n])
    started = np.full(len(offset), NEVER)
    for i in range(n - 1, -1, -1):
        roles = n - i + offset
        deleted, usable = np.append(cost[1:], NEVER) + DELETE, faults[i] in ("", "truncated")
        extra = (TRUNCATED if faults[i] else 0) if usable else NEVER
        fits = (roles % 2 == 0) if initials[i] == "u" else (roles % 2 == 1) & (initials[i] == "a")
        matched = np.where(roles > 0, cost + extra + np.where(fits, 0, RELABEL), NEVER)
        opened = np.append(cost[1:], NEVER) + (extra if initials[i] == "s" else NEVER)
        skipped = np.append(started[1:], NEVER) + DELETE
        started = np.minimum(opened, skipped)
        opening[i] = np.where(skipped <= opened, DELETED, KEPT)
        edits[i] = np.where(deleted <= matched, DELETED, np.where(fits, KEPT, RELABELLED))
        cost = with_insertions(np.minimum(deleted, matched), roles, edits[i])

    # Patterns have an even number of roles, or at least two after the system turn.
    roles = n + offset
    plain = np.where((roles >= 0) & (roles % 2 == 0), cost, NEVER)
    opened = np.where((roles >= 2) & (roles % 2 == 0), started, NEVER)
    best = min(plain.min(), opened.min())
    audits = []
    for table, ends in ((edits, plain), (opening, opened)):
        for column in np.flatnonzero(ends == best):
            audit, i, row = [], 0, table
            while i < n or offset[column] > 0:
                edit = row[i, column]
                audit.append(EDITS[edit])
                if row is opening:  # both edits take a turn, and none of the roles counted here
                    row = edits if edit == KEPT else opening
                    i, column = i + 1, column + 1
                else:
                    i, column = i + (edit != INSERTED), column + (edit == DELETED) - (edit == INSERTED)
            audits.append("".join(audit))
    return int(best), min(audits)


def _repaired(audit: str) -> tuple[list[int], list[str | None]]:
    """Where each repaired turn comes from (-1 if inserted), and its new role, if it gets one."""
    length = len(audit) - audit.count("D")
    sources, roles, i = [], [], 0
    for edit in audit:
        if edit != "D":
            sources.append(-1 if edit == "I" else i)
            left = length - len(roles)
            roles.append(None if edit == "K" else "assistant" if left % 2 else "user")
        i += edit != "I"
    return sources, roles


def _repairs(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
    found = []
    for role, text in zip(roles, texts):
        role, text = list(role), list(text)
        faults, initials = first_faults(role, text), "".join(r[:1] or " " for r in role)
        cost, audit = align(initials, tuple(faults))
        illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(initials, initials[1:])))
        counts = [faults.count(fault) for fault in ("blank", "duplicate", "truncated")]
        found.append((*counts, illegal, cost, audit, *_repaired(audit)))
    columns = ["blank", "duplicate", "truncated", "illegal", "cost", "audit", "sources", "roles"]
    return pd.DataFrame(found, columns=columns)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The cheapest repair of each conversation: one row for each ``conv_id``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. The result has the
    number of turns missing between the first and last (``gaps``), of turns that are ``blank``, ``duplicate``
    or ``truncated`` and of neighbours whose roles don't follow each other (``illegal``), the ``cost`` and
    ``audit`` of the repair, and the turns after it in ``repaired``.

    Rows are taken by turn, null turns first; rows of one turn by role and text. Null roles and texts are read as
    empty. With ``conversations``, a table of ``conv_id``, those without any turn have a row too. A
    conversation is repaired in one piece, so it has to fit in a task.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    repairs = F.pandas_udf(
        _repairs,
        "blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
        "sources array<int>, roles array<string>",
    )
    numbers = F.array_distinct(F.filter("turns.turn", lambda n: n.isNotNull()))
    repaired = F.transform(
        F.arrays_zip("_repair.sources", "_repair.roles"),
        lambda t: F.struct(
            F.coalesce(t.roles, F.get("turns", t.sources).getField("role")).alias("role"),
            F.coalesce(F.get("turns", t.sources).getField("text"), F.lit("")).alias("text"),
        ),
    )
    return (
        rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        .withColumn("_repair", repairs("turns.role", "turns.text"))
        .select(
            "conv_id",
            F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0)).cast("long").alias("gaps"),
            *[f"_repair.{name}" for name in ("blank", "duplicate", "truncated", "illegal", "cost", "audit")],
            repaired.alias("repaired"),
        )
    )


def repair_digests(repaired: DataFrame) -> DataFrame:
    """The result of :func:`repair_conversations` with a digest in place of the repaired turns."""
    lines = F.transform("repaired", lambda t: F.concat(t.role, F.lit(":"), t.text))
    return repaired.withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("repaired")
