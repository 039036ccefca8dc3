"""Totals over everyone below a node, against a walk from every node."""

import random

import pytest

from warehouse_kit.operators.hierarchy import team_totals


def walked(links, values):
    """Sums over the nodes from which the links lead to each node."""
    teams = {n: set() for n in links}
    for start in links:
        at = start
        while at in links and start not in teams[at]:
            teams[at].add(start)
            at = links[at]
    amounts = {n: [values[m] for m in team if values[m] is not None] for n, team in teams.items()}
    return sorted((n, len(team), sum(amounts[n]) if amounts[n] else None) for n, team in teams.items())


def shapes():
    rng = random.Random(5)
    yield "chain", {i: i + 1 for i in range(1, 12)}
    yield "loops", {1: 2, 2: 3, 3: 1, 4: 1, 5: 4, 6: 6, 7: 6, 8: 99, 9: None}
    yield "random", {i: rng.choice([None, *range(1, 40)]) for i in range(1, 40)}
    yield "one manager", {i: 1 if i > 1 else None for i in range(1, 30)}


@pytest.mark.parametrize("name,links", list(shapes()), ids=[n for n, _ in shapes()])
def test_team_totals_match_a_walk(spark, name, links):
    values = {n: None if n % 3 == 0 else n * 10 for n in links}
    df = spark.createDataFrame([(n, m, 1, values[n]) for n, m in links.items()], "id bigint, boss bigint, size bigint, amount bigint")
    assert sorted(map(tuple, team_totals(df, "id", "boss", ["size", "amount"]).collect())) == walked(links, values)


def test_no_nodes_have_no_totals(spark):
    assert team_totals(spark.createDataFrame([], "id bigint, boss bigint, size bigint"), "id", "boss", ["size"]).isEmpty()
