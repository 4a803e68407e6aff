"""The command-line runner lists and runs jobs."""

import os
import tempfile

from cardtrail.__main__ import jobs, main
from cardtrail.session import intermediate_tables_removed, reliable_checkpoint, scratch_path


def test_every_job_is_listed():
    names = set(jobs())
    assert {"best_route_report", "card_usage_report", "kmodes_fit", "cao_seeds", "streaming_daily_usage"} <= names
    assert len(names) >= 87


def test_run_writes_a_result(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "usage")
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert main(["card_usage_report", data_dir, "--out", out, "--format", "parquet"]) == 0
    assert spark.read.parquet(out).count() > 0


def test_only_intermediate_tables_of_the_block_are_removed(spark):
    rows = spark.range(3)
    folder = lambda df: os.path.dirname(df.inputFiles()[0].removeprefix("file://"))
    before = folder(reliable_checkpoint(rows))
    kept = scratch_path(spark, "result")
    with intermediate_tables_removed(spark):
        table = reliable_checkpoint(rows)
        inside = folder(table)
        table.write.parquet(kept)
        assert os.path.exists(inside)
    assert not os.path.exists(inside) and os.path.exists(before)
    assert spark.read.parquet(kept).count() == 3
