"""The command-line entry runs a job with keyword parameters."""

import os
import tempfile

from loggerlab.__main__ import main
from loggerlab.operators import thermal
from loggerlab.sources import tables


def test_cli_writes_the_job_result(spark, root):
    folder = os.path.join(root, "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="loggerlab-cli-", dir="/tmp"), "tc")
    assert main(["thermal_class", folder, "unit=C", "--out", out]) == 0
    got = spark.read.parquet(out)
    want = thermal.thermal_class(tables.readings(spark, folder), "C")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
