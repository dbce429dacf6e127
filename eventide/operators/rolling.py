"""Text files that roll by size and age.

Lines go into folders, and within a folder into one file after the other. A line
starts the next file if it arrives too long after the first line of the present one
or would make that too large. Where a file ends therefore depends on where all before it
ended, so each folder's plan is made in one go; but over slim rows. A whole
millisecond of lines is one row, unless as much arrived within a file's age that its size could matter.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The plan travels to Python workers by value, so they need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_BYTES, MAX_AGE_MS = 64 << 20, 10_000


class FilePlan:
    """Numbers the files of each folder over rows in order; remembers the open file between batches."""

    def __init__(self, max_bytes: int, max_age_ms: int):
        self.max_bytes, self.max_age_ms = max_bytes, max_age_ms
        self.folder, self.number, self.first_ms, self.used = None, 0, None, 0

    def files(self, folder: str, clock: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """File numbers (from 1) of further rows of ``folder``, with their times and bytes."""
        if folder != self.folder:
            self.folder, self.number, self.first_ms = folder, 0, None
        filled, out, start = np.cumsum(sizes), np.empty(len(clock), np.int64), 0
        while start < len(clock):
            before = int(filled[start - 1]) if start else 0
            fresh = self.first_ms is None
            if fresh:
                self.number, self.first_ms, self.used = self.number + 1, int(clock[start]), 0
            full = int(np.searchsorted(filled, before + self.max_bytes - self.used, "right"))
            old = int(np.searchsorted(clock, self.first_ms + self.max_age_ms))
            # Every file takes its first line, however long.
            end = min(max(full, start + fresh), old)
            out[start:end] = self.number
            if end < len(clock):
                self.first_ms = None
            elif end > start:
                self.used += int(filled[end - 1]) - before
            start = end
        return out


def with_file_numbers(lines: DataFrame, folder: str, clock: str, order: list[str], size: str,
                      max_bytes: int = MAX_BYTES, max_age_ms: int = MAX_AGE_MS) -> DataFrame:
    """Add ``file_no``: the file, from 1 within its ``folder``, that each line belongs to.

    Lines are taken by ``clock`` (epoch ms), then ``order``; ``size`` is a line's bytes. None of these may be NULL.
    """
    recent = Window.partitionBy(folder).orderBy(clock).rangeBetween(1 - max_age_ms, 0)
    moments = lines.groupBy(folder, clock).agg(F.sum(size).alias("_bytes")) \
        .withColumn("_tight", F.sum("_bytes").over(recent) > max_bytes)
    marked = lines.join(moments.select(folder, clock, "_tight"), [folder, clock])
    key = [folder, clock, *order]
    loose = moments.where("not _tight").select(folder, clock, "_bytes")
    rows = marked.where("_tight").select(*key, F.col(size).cast("long").alias("_bytes")) \
        .unionByName(loose, allowMissingColumns=True)

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = FilePlan(max_bytes, max_age_ms)
        for batch in batches:
            if not len(batch):
                continue
            folders = batch.column(folder).to_numpy(zero_copy_only=False)
            times, sizes = (batch.column(c).to_numpy() for c in (clock, "_bytes"))
            cuts = [0, *(np.flatnonzero(folders[1:] != folders[:-1]) + 1), len(batch)]
            numbers = [plan.files(folders[a], times[a:b], sizes[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
            yield batch.append_column("file_no", pa.array(np.concatenate(numbers)))

    schema = rows.schema.add("file_no", "long")
    planned = rows.repartition(folder).sortWithinPartitions(*key).mapInArrow(numbered, schema)
    one_by_one = marked.where("_tight").join(planned.where(F.col(order[0]).isNotNull()).drop("_bytes"), key)
    at_once = marked.where("not _tight").join(planned.where(F.col(order[0]).isNull()).select(folder, clock, "file_no"),
                                              [folder, clock])
    return one_by_one.unionByName(at_once).drop("_tight")
