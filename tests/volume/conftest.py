"""Fixture for measuring shuffle volume when tables are too large to broadcast."""

import pytest


@pytest.fixture
def shuffled(spark, settings):
    """Provide a job runner that returns the sorted rows and total shuffle bytes written."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    sources = (
        spark.sparkContext._jsc.sc().env().metricsSystem().getSourcesByName("executor")
    )
    shuffle_counter = sources.head().metricRegistry().counter("shuffleBytesWritten")

    def measure_shuffle(job, *args):
        bytes_before = shuffle_counter.getCount()
        rows = sorted(tuple(row) for row in job(*args).collect())
        return rows, shuffle_counter.getCount() - bytes_before

    return measure_shuffle
