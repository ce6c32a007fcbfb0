"""Failures that are made up for the tests."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from seektrail.streaming.stage import Stage


@contextmanager
def crash_before_commit(when: Callable[[Stage, int], bool]) -> Iterator[None]:
    """Inject and expect a failure after a stage writes a batch but before Spark commits it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def patched_foreach_batch(
        writer: DataStreamWriter, write_batch: Callable
    ) -> DataStreamWriter:
        def write_and_crash(batch_df, batch_id: int) -> None:
            write_batch(batch_df, batch_id)
            if isinstance(write_batch.__self__, Stage) and when(
                write_batch.__self__, batch_id
            ):
                raise OSError("the machine went away")

        return original_foreach_batch(writer, write_and_crash)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(DataStreamWriter, "foreachBatch", patched_foreach_batch)
        with pytest.raises(StreamingQueryException, match="went away"):
            yield
