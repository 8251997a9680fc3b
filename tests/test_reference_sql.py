"""Every job with reference SQL returns what the SQL states.

Runs on sf0.01 and, when present, on the small copy with NULLs, repeated
rows and repeated keys.
"""

import os

import pytest

from cohortlake.plans import jobs, reference_sql
from tests.compare import assert_same

NAMES = reference_sql.names()
FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(os.path.join(os.environ["TEST_DATA_DIR"], f))]


@pytest.mark.parametrize("table_set", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, name, table_set):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], table_set)
    df = getattr(jobs, name)(spark, folder)
    assert_same(df, folder, reference_sql.statement(name))
