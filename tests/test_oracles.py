"""Every job that has reference SQL gives the same rows as the SQL."""

import os

import pytest

from loggerlab.plans import catalog
from loggerlab.plans.sql import statements
from tests.frames import assert_same_rows, duck

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(statements()))
def test_matches_sql(spark, root, name, folder):
    path = os.path.join(root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    expected = duck(path).execute(statements()[name]).df()
    actual = getattr(catalog, name)(spark, path).toPandas()
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(actual, expected)
