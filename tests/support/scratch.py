"""Record an operator's writes to scratch tables."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow.dataset as ds
import pytest

from tallymesh.plans import scratch


class WriteStats(NamedTuple):
    columns: list[str]
    n_rows: int


@contextmanager
def scratch_writes() -> Iterator[list[WriteStats]]:
    """Yield a list that records the columns and row count of each scratch table written in the block."""
    write_stats, original_write = [], scratch._write

    def write_and_record(df, path, *args):
        result = original_write(df, path, *args)
        write_stats.append(
            WriteStats(df.columns, ds.dataset(path.removeprefix("file:")).count_rows())
        )
        return result

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(scratch, "_write", write_and_record)
        yield write_stats
