"""Fault injection that fails a job after a table's files are written but before they are committed."""

from contextlib import contextmanager

import pytest

from lapledger.sources import folders, keyed_table, stages


@contextmanager
def stopped_before_sealing(part_of_path: str):
    """Inject and expect a failure just before a commit marker is created for a path containing ``part_of_path``."""

    def create_marker(spark, location):
        if part_of_path in location:
            raise RuntimeError("stopped by the test")
        folders.create_marker(spark, location)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        for module in (keyed_table, stages):
            patch.setattr(module, "create_marker", create_marker)
        yield
