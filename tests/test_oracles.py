"""Each job against an independently written SQL statement of the same result."""

from __future__ import annotations

import pytest
from attrition.plans import customers as cu
from tests.oracle import assert_same


def test_prepare_dataset_matches_sql(spark, sf001, scratch):
    got = cu.prepare_dataset(spark, sf001, out_dir=scratch, min_rows=100)
    assert_same(got, sf001, cu.PREPARE_DATASET_SQL)


def test_prepare_dataset_fails_below_min_rows(spark, sf0001, scratch):
    with pytest.raises(Exception, match="min_rows"):
        cu.prepare_dataset(spark, sf0001, out_dir=scratch)
