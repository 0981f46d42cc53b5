"""Every query that has a SQL statement gives the same rows in Spark and in DuckDB."""

import os

import pytest

from stockroom import jobs
from stockroom.plans import reference_sql, reference_sql_names

from .conftest import data_dir
from .oracle import compare, duck

DATA_SETS = ("sf0.01", "odd")


@pytest.fixture(scope="module", params=DATA_SETS)
def dataset(request):
    root = os.path.join(data_dir(), request.param)
    if not os.path.isdir(root):
        pytest.skip(f"no data set {request.param}")
    return root, duck(root)


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, dataset, name):
    root, con = dataset
    df = getattr(jobs, name)(spark, root)
    compare(df, con, reference_sql(name))
