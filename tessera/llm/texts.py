"""Helpers shared by the operators that work on document texts."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Upper case to lower case for the letters A to Z alone, as a ``bytes.translate`` table.
LOWER_ASCII = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

#: Rows handled at a time inside a task, which bounds what a step holds besides its input.
STEP_ROWS = 1000


def map_batches(df: DataFrame, step: Callable[[pa.RecordBatch], pa.RecordBatch | None],
                schema: str) -> DataFrame:
    """``df`` with ``step`` applied to slices of at most ``STEP_ROWS`` rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, STEP_ROWS):
                out = step(batch.slice(at, STEP_ROWS))
                if out is not None and len(out):
                    yield out
        # Workers outlive their tasks, beside steps that need the memory.
        batch = out = None
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def as_bytes(column: pa.Array) -> list[bytes]:
    """The values of a string column in UTF-8; null becomes empty."""
    return [v or b"" for v in column.cast(pa.binary()).to_pylist()]


def as_text(column: pa.Array) -> list[str]:
    """The values of a string column; null becomes empty."""
    return [v or "" for v in column.to_pylist()]


def worker_memory(name: str, make: Callable[[], object]) -> object:
    """The object called ``name`` in this Python process, made on first use.

    Functions of this package travel to executors by value, so their module's
    globals last for one task.  What is kept here lasts until the worker ends or
    needs an object of another name, so that steps do not pile up their memories.
    """
    memory = sys.modules.setdefault("_tessera_worker_memory", types.ModuleType("_tessera_worker_memory"))
    if not hasattr(memory, name):
        memory.__dict__.clear()
        setattr(memory, name, make())
    return getattr(memory, name)
