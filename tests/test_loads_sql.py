"""Load and key jobs against their reference SQL."""

import pytest

from feira import jobs
from feira.plans import loads_sql

from .conftest import assert_matches_sql

CASES = {
    "ingest_dataset": loads_sql.INGEST_DATASET_SQL,
    "key_violations_report": loads_sql.KEY_VIOLATIONS_REPORT_SQL,
    "duplicate_key_report": loads_sql.DUPLICATE_KEY_REPORT_SQL,
    "apply_valid_order_updates": loads_sql.APPLY_VALID_ORDER_UPDATES_SQL,
    "apply_order_updates_strict": loads_sql.APPLY_ORDER_UPDATES_STRICT_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_load_job_matches_reference_sql(spark, request, name, folder):
    path = request.getfixturevalue(folder)
    assert_matches_sql(getattr(jobs, name)(spark, path), path, CASES[name])
