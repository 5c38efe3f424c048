"""Silver and gold models against their reference SQL at two scales."""

import os

import pytest

from oracle import assert_same_rows
from spokehouse import jobs

MODELS = [
    "silver_customers", "silver_products", "silver_sales", "silver_erp_customers",
    "silver_erp_locations", "silver_erp_categories", "dim_customers", "dim_products",
    "dim_dates", "fact_sales",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", MODELS)
def test_model_matches_reference(spark, name, scale):
    source = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(getattr(jobs, name)(spark, source), source, name)
