"""Jobs against reference SQL run by DuckDB over the same tables, on the
regular data and on the small set with NULLs, repeats and repeated keys."""

import pytest

from tests.oracle import assert_same
from warehouse_kit.plans import bookings, claims, projects


def test_project_tasks_with_hot_projects_spread(spark, sf001):
    # A low threshold makes every project with 5 or more side rows take the spread path.
    assert_same(projects.project_tasks(spark, sf001, hot_rows=5, spread=4), sf001, projects.PROJECT_TASKS_SQL)
