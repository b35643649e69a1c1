"""Repaired conversations against trying every alignment. All turns are made up, most of them faulty on purpose."""

import random
from functools import cache

from pmforge.llm import turns

SCHEMA = "conv_id long, turn int, role string, text string, audit string"
FAULTS = ("", "", "", "", "blank", "duplicate", "truncated")


def cheapest(initials, faults):
    """Tries all edits towards every length of the pattern."""
    patterns = [opening + "ua" * k for k in range(len(initials) + 2) for opening in ("", "s") if k or not opening]

    def repair(pattern):
        @cache
        def rest(i, j):
            if i == len(initials) and j == len(pattern):
                return 0, ""
            ways = []
            if i < len(initials):
                ways.append((2, "D", i + 1, j))
                if j < len(pattern) and faults[i] in ("", "truncated"):
                    extra = 5 if faults[i] else 0
                    if initials[i] == pattern[j]:
                        ways.append((extra, "K", i + 1, j + 1))
                    if pattern[j] != "s":
                        ways.append((extra + 1, "R", i + 1, j + 1))
            if j < len(pattern) and pattern[j] != "s":
                ways.append((5, "I", i, j + 1))
            return min(((cost + rest(*to)[0], edit + rest(*to)[1]) for cost, edit, *to in ways), default=(10**9, ""))

        return rest(0, 0)

    return min(map(repair, patterns))


def test_repairs_are_the_cheapest():
    rng = random.Random(0)
    for _ in range(1_500):
        n = rng.randrange(9)
        initials = "".join(rng.choice("uuuaaas x") for _ in range(n))
        faults = tuple(rng.choice(FAULTS) for _ in range(n))
        assert turns.align(initials, faults) == cheapest(initials, faults)


def test_long_conversations_are_aligned_within_a_band():
    good = "ua" * 2_000
    assert turns.align(good, ("",) * 4_000) == (0, "K" * 4_000)
    cost, audit = turns.align(good[:1_001] + good[1_002:], ("",) * 3_999)
    assert cost == 2 and audit.count("D") == 1


def repaired(spark, rows, conversations=None):
    df = spark.createDataFrame([(*r, "mine") for r in rows], SCHEMA)
    if conversations is not None:
        conversations = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return {r.conv_id: r for r in turns.repair_conversations(df, conversations).collect()}


def test_turns_after_the_repair(spark):
    rows = [
        (1, 1, "system", "Be brief."), (1, 2, "user", "Hello!"), (1, 3, "user", "Hi."), (1, 6, "assistant", " \t"),
        (1, 6, "user", "Bye."), (1, 7, "assistant", "Bye."),
        (2, None, "user", "Why?"), (2, 5, "assistant", "Because"), (2, 5, "assistant", "Because"),
        (3, 0, None, None), (None, 0, "user", "One."), (None, 1, "assistant", "Two."),
    ]
    got = repaired(spark, rows, conversations=[1, 2, 3, 4])
    said = lambda conv: [tuple(t) for t in got[conv].repaired]
    first = got[1]
    assert (first.gaps, first.blank, first.duplicate, first.truncated, first.illegal, first.cost) == (2, 1, 0, 0, 1, 3)
    assert first.audit == "KKRDKK"
    assert said(1) == [("system", "Be brief."), ("user", "Hello!"), ("assistant", "Hi."), ("user", "Bye."), ("assistant", "Bye.")]
    assert (got[2].gaps, got[2].duplicate, got[2].truncated, got[2].cost, got[2].audit) == (0, 1, 1, 6, "DDD")
    assert (got[3].blank, got[3].audit, said(3)) == (1, "D", [])
    assert (got[4].gaps, got[4].cost, got[4].audit, said(4)) == (0, 0, "", [])
    assert said(None) == [("user", "One."), ("assistant", "Two.")]
    digests = turns.repair_digests(turns.repair_conversations(spark.createDataFrame([], SCHEMA)))
    assert digests.count() == 0 and digests.columns[-1] == "repaired_sha256"
