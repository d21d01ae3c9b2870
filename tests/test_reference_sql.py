"""Every report with reference SQL equals that SQL on DuckDB, on the regular and the odd
extracts."""

import os

import pytest

from sellerkpi.plans import reports
from sellerkpi.reference import reference_sql, reference_sql_names

from compare import assert_same

NAMES = [n for n in reference_sql_names() if hasattr(reports, n)]


def _dirs():
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        return []
    out = [os.path.join(base, "sf0.01")]
    odd = os.path.join(base, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("source_dir", _dirs() or [None])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, source_dir):
    if source_dir is None:
        pytest.skip("TEST_DATA_DIR is not set")
    df = getattr(reports, name)(spark, source_dir)
    assert_same(df, source_dir, reference_sql(name))
