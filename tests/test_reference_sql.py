"""Every job with reference SQL returns the same rows as DuckDB running that SQL on the same tables."""

import os

import pytest

from buyagain.plans import jobs
from buyagain.plans import reference_sql as ref
from compare import diff_frames, duckdb_frame

NAMES = sorted(n[: -len("_SQL")].lower() for n in dir(ref) if n.endswith("_SQL") and n.isupper())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_dir, name, scale):
    folder = os.path.join(data_dir, scale)
    got = getattr(jobs, name)(spark, folder).toPandas()
    want = duckdb_frame(getattr(ref, name.upper() + "_SQL"), folder)
    assert diff_frames(got, want) == []
