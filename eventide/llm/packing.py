"""Packing of tokenised documents into sequences of a fixed length.

The plan is made over a histogram: how many pieces there are of each length. A
best-fit-decreasing pass places whole counts at a time, so its work and its size
depend on the sequence length alone and not on the number of documents. Pieces
then find their places by their rank among the pieces of equal length.
"""

from __future__ import annotations

import bisect
import json
import re
import zlib
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.config import stage
from eventide.llm.buffers import bound_batches

# How byte-level tokenizers split a text before merging, but for gaps before a word: without
# looking ahead, the pattern needs no steps back and runs twice as fast.
WORD_PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
# Gaps of which the last character belongs to the word after them.
WIDE_GAP = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{2,}+")


def byte_pair_encoding(tokenizer: str) -> tiktoken.Encoding:
    """The fast encoder with the same ids as a byte-level tokenizer's JSON file.

    It merges pairs in the order of their ids, so the file's merges must be in that order.
    Whole texts go through ``encoded``, which cuts them at wide gaps and added tokens first.
    """
    content = json.loads(tokenizer)
    vocabulary, merges = content["model"]["vocab"], content["model"]["merges"]
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in merges]
    if (content["pre_tokenizer"] or {}).get("type") != "ByteLevel" or merged != sorted(merged):
        raise ValueError("a byte-level tokenizer with merges in the order of their ids is needed")
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    if any(t.get(rule) for t in content["added_tokens"] for rule in ("single_word", "lstrip", "rstrip")):
        raise ValueError("added tokens must stand for exactly their text")
    # printable bytes stand for themselves, the others for the characters from 256 on
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def encoded(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a text; added tokens that it spells out get their single ids."""
    added = sorted(encoding.special_tokens_set, key=len, reverse=True)
    if any(token in text for token in added):
        parts = re.split(f"({'|'.join(map(re.escape, added))})", text)
        return [i for n, part in enumerate(parts) for i in (
            [encoding.encode_single_token(part)] if n % 2 else _encoded_words(encoding, part))]
    return _encoded_words(encoding, text)


def _encoded_words(encoding: tiktoken.Encoding, text: str) -> list[int]:
    edges = [0, *(gap.end() - 1 for gap in WIDE_GAP.finditer(text) if gap.end() < len(text)), len(text)]
    if len(edges) == 2:
        return encoding.encode_ordinary(text)
    return [i for a, b in zip(edges, edges[1:]) for i in encoding.encode_ordinary(text[a:b])]


def token_pieces(text: Column, tokenizer: str, end_id: int, length: int) -> Column:
    """Each whole text's tokens, ended by ``end_id``, as an array of pieces.

    A piece has ``piece`` (from 0), ``start`` (tokens before it), ``length`` and
    ``ids_crc32`` (of its ids as little-endian 32-bit integers). Only texts of more
    than ``length`` tokens are cut: all pieces but the first are then full. Null
    reads as empty and gives one piece with the end token. ``tokenizer`` is the
    content of a tokenizer's JSON file.
    """
    kind = "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>"
    step = 4 * length

    @F.arrow_udf(kind)
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = byte_pair_encoding(tokenizer)
        for texts in batches:
            offsets, rows = [0], []
            for text in texts:
                ids = array("I", [*encoded(encoding, text.as_py() or ""), end_id]).tobytes()
                first = (len(ids) - 1) % step + 1
                edges = [0, *range(first, len(ids) + 1, step)]
                rows += [(i, a // 4, (b - a) // 4, zlib.crc32(ids[a:b]))
                         for i, (a, b) in enumerate(zip(edges, edges[1:]))]
                offsets.append(len(rows))
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            pieces = pa.StructArray.from_arrays(
                [pa.array(columns[0], pa.int32()), *map(pa.array, columns[1:])],
                ["piece", "start", "length", "ids_crc32"])
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pieces)

    return cut(text)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit-decreasing over counts: where the pieces of each length go.

    Each row is (length, first rank, end rank, first sequence, pieces per
    sequence, offset): the pieces of that length with those ranks fill
    consecutive sequences, so many in each, from that offset on.
    """
    # runs of sequences with equal free space: (free, first sequence, how many)
    open_runs: list[tuple[int, int, int]] = []
    plan, sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(open_runs, (length, -1, -1))
            if at < len(open_runs):
                free, first, many = open_runs.pop(at)
            else:
                each = capacity // length
                free, first, many = capacity, sequences, -(-left // each)
                sequences += many
            each = min(free // length, left)
            used = min(many, left // each)
            plan.append((length, rank, rank + used * each, first, each, capacity - free))
            if many > used:
                bisect.insort(open_runs, (free, first + used, many - used))
            if free > each * length:
                bisect.insort(open_runs, (free - each * length, first, used))
            rank, left = rank + used * each, left - used * each
    return plan


def pack_pieces(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` in it, without gaps.

    Lengths must lie between 1 and ``capacity``. Columns of these two names are
    replaced. Pieces of equal length are ranked in parts, one for each of the
    session's shuffle partitions and more, so no length gathers in one task.
    """
    spark = pieces.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.drop("sequence_id", "offset")
    numbered = stage(pieces.withColumn("_row", F.monotonically_increasing_id())
                     .withColumn("_part", F.pmod(F.xxhash64("_row"), F.lit(parts))), "packing")
    sizes = numbered.groupBy(F.col(length).alias("_length"), "_part").count()
    before = Window.partitionBy("_length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    counts = {r["_length"]: r["n"] for r in sizes.groupBy("_length").agg(F.sum("count").alias("n")).collect()}
    plan = spark.createDataFrame(
        plan_sequences(counts, capacity),
        "_length bigint, _from bigint, _to bigint, _first bigint, _each bigint, _offset bigint")

    within = Window.partitionBy(length, "_part").orderBy("_row")
    ranked = (numbered.withColumn("_rank", F.row_number().over(within) - 1)
              .join(starts, (F.col(length) == F.col("_length")) & (numbered["_part"] == starts["_part"]))
              .withColumn("_rank", F.col("_rank") + F.col("_before"))
              .drop("_length", "_before", "_part"))
    # a few rows per possible length, whatever the number of pieces
    placed = ranked.join(F.broadcast(plan), (F.col(length) == F.col("_length"))
                         & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
    in_run = F.col("_rank") - F.col("_from")
    return placed.select(
        *(placed[c] for c in pieces.columns),
        (F.col("_first") + F.floor(in_run / F.col("_each"))).alias("sequence_id"),
        (F.col("_offset") + in_run % F.col("_each") * F.col(length)).alias("offset"))


def pack_documents(documents: DataFrame, tokenizer_file: str, *, key: str = "doc_id",
                   text: str = "text", end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """Tokenise whole texts and pack them: one row per piece, with its place.

    Every input row is packed, also rows with null or repeated keys; an empty table
    gives no rows. Other columns of ``documents`` are not carried.
    """
    bound_batches(documents.sparkSession)
    tokenizer = Path(tokenizer_file).read_text(encoding="utf-8")
    pieces = (documents.select(F.col(key), token_pieces(F.col(text), tokenizer, end_id, capacity).alias("_p"))
              .select(key, F.inline("_p")))
    return pack_pieces(pieces, capacity)
