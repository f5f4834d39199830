"""Repaired conversations equal those of a search over all edits. All turns are made up."""

import hashlib
import random
from functools import cache

from sitelens.llm import turn_repair

WHITE_SPACE = " \t\n\x0b\x0c\r"
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
FITTING = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}
SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest_edits(rows):
    """Figures, audit and digest of one conversation's sorted (turn, role, text)."""
    seen, faults = set(), []
    for _, role, text in rows:
        bare = text.strip(WHITE_SPACE)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))

    @cache
    def best(i, state, inserts):
        ways = [(0, "", ())] if i == len(rows) and state in ("", "a") else []
        if inserts:
            cost, audit, turns = best(i, FITTING[state], inserts - 1)
            ways.append((cost + 3, "I" + audit, ((NAMES[FITTING[state]], ""), *turns)))
        if i < len(rows):
            _, role, text = rows[i]
            cost, audit, turns = best(i + 1, state, 2)
            ways.append((cost + 4, "D" + audit, turns))
            if faults[i] not in ("blank", "duplicate"):
                extra = 3 * (faults[i] == "truncated")
                if after := NEXT.get((state, role[:1])):
                    cost, audit, turns = best(i + 1, after, 2)
                    ways.append((cost + extra, "K" + audit, ((role, text), *turns)))
                cost, audit, turns = best(i + 1, FITTING[state], 2)
                ways.append((cost + extra + 3, "R" + audit, ((NAMES[FITTING[state]], text), *turns)))
        return min(ways) if ways else (10**9, "", ())

    cost, audit, turns = best(0, "", 2)
    numbers = {n for n, _, _ in rows if n is not None}
    initials = [role[:1] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest()
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit, digest), turns


def made_up_turns(conversations):
    draw = random.Random(5)
    roles, texts = ["user", "assistant", "system", "tool", "", "user", "assistant"], ["Yes.", "No!", "why", "", " \n", "é?", "ok. \t", "Long. " * 30]
    return [
        (c, draw.choice([None, *range(9)]), draw.choice(roles), draw.choice(texts) + str(draw.choice(["", "", "1."])))
        for c in range(conversations) for _ in range(draw.randint(0, 9))
    ]


def test_random_conversations(spark):
    rows = made_up_turns(400)
    ids = spark.range(400).selectExpr("id AS conv_id")
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", audit string").repartition(5)
    found = {r[0]: tuple(r)[1:] for r in turn_repair.conversation_repairs(df, ids).collect()}
    repaired = {}
    for r in turn_repair.repaired_turns(df).orderBy("conv_id", "turn").collect():
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    for c in range(400):
        own = sorted([r[1:] for r in rows if r[0] == c], key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        figures, turns = cheapest_edits(own)
        assert found[c] == figures
        assert repaired.get(c, []) == list(turns)


def test_conversation_over_many_batches(spark):
    turns = [(7, i, ("user", "assistant", "assistant")[i % 3], f"{i}.") for i in range(30_000)]
    df = spark.createDataFrame([(1, 0, "user", "Hi."), *turns, (9, 0, "assistant", "Hi.")], SCHEMA)
    found = {r.conv_id: (r.audit, r.cost) for r in turn_repair.conversation_repairs(df).collect()}
    assert found == {1: ("KI", 3), 7: ("KKIK" * 10_000, 30_000), 9: ("IK", 3)}


def test_odd_tables(spark):
    assert turn_repair.conversation_repairs(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = turn_repair.conversation_repairs(spark.createDataFrame([(None, None, None, None), (None, 3, "user", "Hi.")], SCHEMA)).collect()
    assert [(r.conv_id, r.gaps, r.blank, r.audit) for r in rows] == [(None, 0, 1, "DKI")]
