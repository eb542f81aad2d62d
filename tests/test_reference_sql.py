"""Every job with reference SQL returns exactly the rows the SQL does."""

import os

import pytest

from tweetscope import catalog
from tweetscope.plans import reference_sql, reference_sql_names

from .compare import assert_same_rows

SCALES = ("sf0.01", "odd")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, data_root, name, scale):
    data_dir = os.path.join(data_root, scale)
    df = getattr(catalog, name)(spark, data_dir)
    assert_same_rows(df, data_dir, reference_sql(name))
