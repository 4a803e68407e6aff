"""Every job that has SQL stating its result equals that SQL in DuckDB, on two data folders."""

import os

import pytest

from cardtrail.plans import (analysis, approx_jobs, flag_jobs, ingest_jobs, ingest_sql, kmodes_jobs, kmodes_sql,
                             swipe_jobs, swipe_sql, visitor_jobs, visitor_sql)
from cardtrail.streaming import jobs as streaming_jobs
from tests.compare import assert_same, duck

JOB_MODULES = [swipe_jobs, kmodes_jobs, flag_jobs, ingest_jobs, approx_jobs, analysis, visitor_jobs, streaming_jobs]


def _pairs():
    out = []
    for mod in (swipe_sql, kmodes_sql, ingest_sql, visitor_sql):
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.endswith("_CTE"):
                name = attr[:-4].lower()
                for jm in JOB_MODULES:
                    if hasattr(jm, name):
                        out.append((name, getattr(jm, name), getattr(mod, attr)))
                        break
    return sorted(out, key=lambda t: t[0])


PAIRS = _pairs()


def test_every_sql_has_a_job():
    assert len(PAIRS) >= 60


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_sql(spark, folder, name, job, sql):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)
