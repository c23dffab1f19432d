"""Each job against its reference SQL run in DuckDB over the same tables."""

import pytest

from skyfold.plans import jobs
from skyfold.plans.reference_sql import REFERENCE_SQL
from tests.compare import diff, duck_rows, spark_rows

BATCH = sorted(n for n in REFERENCE_SQL if hasattr(jobs, n))


@pytest.mark.parametrize("name", BATCH)
def test_matches_reference(spark, sf001, name):
    got = getattr(jobs, name)(spark, sf001)
    cols, want = duck_rows(sf001, REFERENCE_SQL[name])
    assert [c.lower() for c in got.columns] == [c.lower() for c in cols]
    have = spark_rows(got)
    missing, extra = diff(want, have)
    assert not missing and not extra, f"{name}: missing {missing} extra {extra}"
