"""The command-line runner writes a job's result where it is told to."""

import os

from seriesforge.__main__ import job_names, main


def test_job_names_cover_the_jobs():
    names = job_names()
    assert {"refine_silver", "kpi_summary", "largest_moves"} <= set(names)
    assert not any(n.startswith("_") for n in names)


def test_runner_writes_result(spark, small_data_dir, scratch):
    out = os.path.join(scratch, "moves")
    main(["largest_moves", small_data_dir, "--output", out])
    written = spark.read.parquet(out)
    assert written.columns == ["series_id", "month", "pct_change"]
    assert written.count() > 0
