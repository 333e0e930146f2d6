"""Fault injection helpers that simulate interrupted writes and task failures."""

from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, DataFrameWriter


@contextmanager
def stopped_while_writing(table: str, *, committed: bool = False):
    """Fail the first write to `table` just before or after its commit; expect the block to raise."""
    original_write = DataFrameWriter.parquet

    def write_then_fail(writer, path, **options):
        original_write(writer, path, **options)
        if Path(path).parent.name == table:
            if not committed:
                (Path(path) / "_SUCCESS").unlink()
            raise RuntimeError("stopped by the test")

    with patch.object(DataFrameWriter, "parquet", write_then_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the rows unchanged, but fail each task's first attempt after it emits all its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("task lost on purpose")

    return df.mapInArrow(yield_then_fail, df.schema)
