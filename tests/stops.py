"""Simulate a job failure after its data files are written but before its commit marker is."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from panelwright.sources import files


class SimulatedInterruption(Exception):
    pass


@contextmanager
def stopped_before_commit(part_of_path: str) -> Iterator[None]:
    original_write_bytes = files.write_bytes

    def fail_on_commit_marker(spark, location, content):
        if "/_committed/" in location and part_of_path in location:
            raise SimulatedInterruption(location)
        original_write_bytes(spark, location, content)

    with mock.patch.object(files, "write_bytes", fail_on_commit_marker):
        yield
