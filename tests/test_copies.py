"""Copies brought up to date, from small rows made up for the tests."""

import pytest

from warehouse_kit.catalog import copies
from warehouse_kit.catalog.switch import partition_locations
from warehouse_kit.sinks.writes import append_partitioned
from warehouse_kit.workspace import new_workspace


def test_only_differing_partitions_are_written(spark, monkeypatch):
    table = new_workspace(spark, "copies_test").table("copy")
    rows = lambda *r: spark.createDataFrame(r, "id int, note string, day int")
    append_partitioned(rows((1, "a", 1), (2, "b", 2), (2, "b", 2), (3, None, 3), (4, "d", None), (5, "e", 5)), table, ["day"])
    before = partition_locations(spark, table)
    source = rows((1, "a", 1), (2, "b", 2), (3, "", 3), (4, "d", None), (6, "f", 6), (6, "f", 6))
    told = {(r.day, r.action, r.row_count) for r in copies.update_copy(source, table).collect()}
    assert told == {(1, "kept", 1), (2, "replaced", 1), (3, "replaced", 1), (None, "kept", 1), (5, "removed", 0), (6, "added", 2)}
    assert sorted(map(str, spark.table(table).collect())) == sorted(map(str, source.collect()))
    after = partition_locations(spark, table)
    assert {k for k in after if after[k] == before.get(k)} == {("1",), ("__HIVE_DEFAULT_PARTITION__",)} and ("5",) not in after

    def refuse(*args):
        pytest.fail("an equal copy must not be written")

    with monkeypatch.context() as patched:
        patched.setattr(copies, "replace_partitions", refuse)
        assert {r.action for r in copies.update_copy(source, table).collect()} == {"kept"}
    assert {r.action for r in copies.update_copy(source.limit(0), table).collect()} == {"removed"}
    assert spark.table(table).isEmpty()
