"""Repaired conversations against a search over all edits. The turns are made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from warehouse_kit.llm import turns

NAMES = {"u": "user", "a": "assistant"}


def may_come(roles):
    return re.match(r"(s?(ua)*u?)\Z", roles)


def due(roles):
    return "u" if may_come(roles + "u") else "a"


def insert(way):
    cost, edits, roles, said = way
    role = due(roles)
    return cost + 2, edits + "I", roles + role, (*said, NAMES[role] + ":")


def expected(rows):
    """The report of turns in order, by keeping the best way to every kind of beginning."""
    seen, faults = set(), []
    for _, role, text in rows:
        core = re.sub("[\x20\x09-\x0d]", "", text or "")
        faults.append("blank" if not core else "duplicate" if (role, text) in seen else "truncated" if core[-1] not in ".!?" else None)
        seen.add((role, text))
    ways = [(0, "", "", ())]
    for (_, role, text), fault in zip(rows, faults):
        best = {}
        for way in ways:
            for cost, edits, roles, said in (way, insert(way), insert(insert(way))):
                found = [(cost + 3, edits + "D", roles, said)]
                if fault not in ("blank", "duplicate"):
                    extra = fault == "truncated"
                    new = due(roles)
                    found.append((cost + 2 + extra, edits + "R", roles + new, (*said, f"{NAMES[new]}:{text}")))
                    if role and may_come(roles + role[0]):
                        found.append((cost + extra, edits + "K", roles + role[0], (*said, f"{role}:{text}")))
                for f in found:
                    kind = f[2] if len(f[2]) < 2 and f[2] != "u" else f[2][-1]
                    best[kind] = min(best.get(kind, f), f)
        ways = list(best.values())
    ends = [w for way in ways for w in (way, insert(way), insert(insert(way))) if re.match(r"(s?(ua)+)?\Z", w[2])]
    cost, edits, _, said = min(ends)
    given = {t for t, _, _ in rows if t is not None}
    initials = [(r or "")[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    gaps = max(given) - min(given) + 1 - len(given) if given else 0
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits, hashlib.sha256("\n".join(said).encode()).hexdigest())


def made_up(rng, conversation, n):
    roles = ["user", "user", "assistant", "assistant", "system", "tool", "", None]
    texts = ["Hi.", "ok?", "no", "", " \n", "Yes! ", "é.", "a b", "q.", None]
    return [(conversation, rng.choice([None, *range(n)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, n))]


@pytest.mark.parametrize("tasks", ["1", "23"])
def test_cheapest_repair_of_short_and_spread_conversations(spark, tasks):
    rng = random.Random(5)
    rows = [r for c in [None, *range(200)] for r in made_up(rng, c, 8)]
    rows += [(c, i // 2, ("user", "assistant", "system")[rng.randrange(3)], f"{rng.randrange(500)}" + rng.choice(".!?, ")) for c in (900, 901) for i in range(700)]
    df = spark.createDataFrame([(*r, 0) for r in rows], "conv bigint, turn bigint, role string, text string, row int").repartition(3)
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", tasks)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        report = turns.repair_report(turns.repair_conversations(df, "conv", "turn", "role", "text")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    given = defaultdict(list)
    for conversation, *turn in rows:
        given[conversation].append(tuple(turn))
    order = lambda value: (value is not None, value.encode() if isinstance(value, str) else value or 0)
    want = {c: expected(sorted(t, key=lambda r: tuple(map(order, r)))) for c, t in given.items()}
    assert {r[0]: tuple(r)[1:] for r in report} == want and len(report) == len(want)


def test_edits_carry_texts_and_roles(spark):
    rows = [(1, 0, "user", "Why?"), (1, 1, "user", "Because."), (1, 2, "user", " "), (2, 0, "user", "Hello.")]
    df = spark.createDataFrame(rows, "conv bigint, turn bigint, role string, text string")
    edits = turns.repair_conversations(df, "conv", "turn", "role", "text").orderBy("conversation", "row", "step").collect()
    assert [(r.conversation, r.turn, r.edit, r.role, r.text, r.cost) for r in edits] == [
        (1, 0, "K", "user", "Why?", 0), (1, 1, "R", "assistant", "Because.", 2), (1, 2, "D", "user", " ", 3),
        (2, 0, "K", "user", "Hello.", 0), (2, None, "I", "assistant", "", 2),
    ]


def test_no_turns(spark):
    none = spark.createDataFrame([], "conv bigint, turn bigint, role string, text string")
    assert turns.repair_report(turns.repair_conversations(none, "conv", "turn", "role", "text")).count() == 0
