"""Reports without reference SQL return the documented columns and types."""

import os

import pytest

from sellerkpi import schemas
from sellerkpi.plans import reports

EXPECTED = {
    "approx_keywords_per_client": "client_id bigint, keywords double",
    "approx_avg_keyword": "avg_keyword double",
    "approx_token_holders": "status boolean, holders double, eu_holders double, "
                            "na_holders double, fe_holders double",
    "sampled_cogs_adoption": "cogs_adoption double, sample_rows bigint",
    "listing_preview": ", ".join(f"{f.name} {f.dataType.simpleString()}"
                                 for f in schemas.LISTINGS.fields),
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_columns_and_types(spark, data_dir, name):
    df = getattr(reports, name)(spark, os.path.join(data_dir, "sf0.001"))
    got = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
    assert got == EXPECTED[name]
    assert df.count() >= 1
