"""The jobs against their reference SQL on the small tables with nulls and repeats."""

import pytest

from skyfold.plans import jobs
from skyfold.plans.reference_sql import REFERENCE_SQL
from tests.compare import diff, duck_rows, spark_rows

NAMES = sorted(n for n in REFERENCE_SQL if hasattr(jobs, n) and n != "resume_statistics_after_stop")


@pytest.mark.parametrize("name", NAMES)
def test_odd_matches_reference(spark, odd, name):
    got = getattr(jobs, name)(spark, odd)
    _, want = duck_rows(odd, REFERENCE_SQL[name])
    missing, extra = diff(want, spark_rows(got))
    assert not missing and not extra, f"{name}: missing {missing} extra {extra}"
