"""Each job with a SQL statement of its result matches it on DuckDB."""

import pytest

from proplens.plans import catalog
from proplens.plans.sql import load, names
from tests.compare import assert_same_bag
from tests.conftest import duck_for, sf_dir

ORACLE_NAMES = names()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ORACLE_NAMES)
def test_job_matches_sql(spark, folder, name):
    """sf0.01 is the regular data; odd holds nulls, repeated rows and keys."""
    path = sf_dir(folder)
    job = catalog.JOBS[name]
    df = job(spark, path)
    con = duck_for(path)
    float32 = any(f.dataType.simpleString() == "float" for f in df.schema.fields)
    assert_same_bag(df, con, load(name), rtol=2e-6 if float32 else 1e-7)
