"""Locality-sensitive text fingerprints from the quartiles of hashed byte triplets.

Every run of three bytes of a text is hashed to one of ``BUCKETS`` counters. The
digest states, for each counter, in which quarter of the text's own counts it
lies, after a header with the text's length on a logarithmic scale. A small edit
changes few counts and so few digits of the digest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.llm.buffers import chunks, text_buffers

BUCKETS = 512
# A length step is about 10 percent; this many steps apart count as wholly different.
LENGTH_STEPS = 24
LENGTH_SHARE = 0.1


def _digests(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of quartile codes (0 to 3) per text, before them the length's two bytes."""
    codes = data.astype(np.uint32)
    hashed = (codes[:-2] * np.uint32(0x01000193) + codes[1:-1]) * np.uint32(0x01000193) + codes[2:]
    hashed = (hashed * np.uint32(0x9E3779B1)) >> np.uint32(32 - (BUCKETS.bit_length() - 1))
    out = np.zeros((len(offsets) - 1, 2 + BUCKETS // 4), np.uint8)
    ranks = np.array([BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4]) - 1
    for row, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
        counts = np.bincount(hashed[a : max(a, b - 2)], minlength=BUCKETS)
        cuts = np.partition(counts, ranks)[ranks]
        quarters = (counts[:, None] > cuts).sum(axis=1).reshape(-1, 4)
        length = int(round(np.log(b - a + 1) / np.log(1.1)))
        out[row, :2] = divmod(length, 256)
        out[row, 2:] = quarters @ (64, 16, 4, 1)
    return out


def fingerprint(text: Column) -> Column:
    """The digest of each whole text as a hexadecimal string; null reads as empty."""
    @F.arrow_udf("string")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            data, offsets = text_buffers(texts)
            yield pa.array([row.tobytes().hex() for first, last in chunks(offsets)
                            for row in _digests(np.append(data[offsets[first] : offsets[last]], [0, 0]),
                                                offsets[first : last + 1] - offsets[first])], pa.string())

    return digests(text)


def _unpacked(digests: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    rows = np.frombuffer(bytes.fromhex("".join(digests.to_pylist())), np.uint8)
    rows = rows.reshape(-1, 2 + BUCKETS // 4)
    codes = (rows[:, 2:, None] >> np.array([6, 4, 2, 0], np.uint8)) & 3
    return rows[:, 0] * 256.0 + rows[:, 1], codes.reshape(len(rows), -1).astype(np.int8)


def likeness(left: Column, right: Column) -> Column:
    """How alike two digests are, from 0 to 1; equal digests give 1, a null digest gives null.

    Digits differ by up to three quarters of the range; a text's likeness falls
    from 1 with the mean difference, and reaches 0 at that of unrelated digests.
    """
    @F.arrow_udf("double")
    def compared(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for a, b in batches:
            (length_a, codes_a), (length_b, codes_b) = _unpacked(a), _unpacked(b)
            apart = np.minimum(np.abs(length_a - length_b) / LENGTH_STEPS, 1)
            # independent digits lie 1.25 apart on average
            differ = np.minimum(np.abs(codes_a - codes_b).mean(axis=1) / 1.25, 1)
            yield pa.array(1 - LENGTH_SHARE * apart - (1 - LENGTH_SHARE) * differ)

    both = left.isNotNull() & right.isNotNull()
    empty = F.lit("0" * (4 + BUCKETS // 2))
    return F.when(both, compared(F.coalesce(left, empty), F.coalesce(right, empty)))
