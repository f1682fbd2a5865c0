"""The command line runs a report job and saves its rows."""

import os

from tests.conftest import data_root
from wattweek.__main__ import main
from wattweek.plans import jobs


def test_report_command_writes_job_rows(spark, scratch_dir):
    root = os.path.join(data_root(), "sf0.001")
    out = scratch_dir + "/weekly_energy"
    main(["report", "weekly_energy", root, out])
    assert spark.read.parquet(out).count() == jobs.weekly_energy(spark, root).count()
