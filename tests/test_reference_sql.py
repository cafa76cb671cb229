"""Every job with reference SQL returns exactly the SQL's rows (DuckDB), on the
smallest table set and on the small set with NULLs, repeated rows and keys."""

import pytest

from compare import diff
from rosterlink.plans.reference_sql import REFERENCE_SQL


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    path = data_dir / folder
    if not path.is_dir():
        pytest.skip(f"{path} not present")
    assert diff(spark, path, name, REFERENCE_SQL[name]) == []
