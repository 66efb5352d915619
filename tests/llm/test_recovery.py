"""The operators that shuffle give the same rows after all shuffle files are lost."""

import pytest

from lapledger.llm import queries


@pytest.mark.parametrize(
    "job",
    [
        queries.repeated_substrings,
        queries.repeated_lines,
        queries.simhash_groups,
        queries.source_mix,
    ],
)
def test_the_result_survives_the_loss_of_shuffle_files(cluster, small_dir, job):
    rows = job(cluster, small_dir)
    before = sorted(rows.collect())
    executor = cluster.sparkContext._jsc.sc().env()
    executor.mapOutputTracker().removeOutputsOnExecutor(executor.executorId())
    assert sorted(rows.collect()) == before
