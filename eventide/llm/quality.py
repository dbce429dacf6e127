"""Text quality from how well dictionaries of good and of bad text compress it.

Two zstandard dictionaries are filled with labelled good and bad texts. A text
that resembles the good ones becomes smaller with their dictionary, and the
other way round; the difference of the two sizes, divided by the length of the text, is
turned into a probability by logistic calibration on texts kept out of the
dictionaries. Texts are compressed whole, in blocks, so that a long text is
judged by the dictionaries throughout and not by its own earlier parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.buffers import text_buffers

BLOCK_BYTES = 2048
LEVEL = 6
# Length of the passages that a text gives to a dictionary.
PASSAGE_BYTES = 200


@dataclass(frozen=True)
class QualityModel:
    """The two dictionaries and the logistic curve over the size difference."""

    good: bytes
    bad: bytes
    slope: float = 1.0
    offset: float = 0.0

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        found = []
        for content in (self.good, self.bad):
            words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=LEVEL)
            found.append(zstandard.ZstdCompressor(
                dict_data=words, write_content_size=False, write_checksum=False))
        return found

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_compressors"}

    def difference(self, text: bytes | memoryview) -> float:
        """Bytes saved per byte by the good dictionary over the bad one; 0 for an empty text."""
        good = bad = 0
        with_good, with_bad = self._compressors
        for start in range(0, len(text), BLOCK_BYTES):
            block = text[start : start + BLOCK_BYTES]
            good += len(with_good.compress(block))
            bad += len(with_bad.compress(block))
        return (bad - good) / len(text) if len(text) else 0.0

    def probability(self, difference: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * difference + self.offset, -30, 30)))


def train_quality_model(documents: DataFrame, labels: DataFrame, *, key: str = "doc_id",
                        text: str = "text", label: str = "quality", rows_per_class: int = 1000,
                        dictionary_bytes: int = 400_000, seed: int = 11) -> QualityModel:
    """Fit a model on about ``rows_per_class`` labelled texts of each class (1 good, 0 bad).

    Unlabelled and empty texts teach nothing. Two thirds of the sample fill the
    dictionaries, the rest calibrates. A class without texts gets an empty
    dictionary and the calibration is left flat.
    """
    labels = labels.select(F.col(key).alias("key"), F.col(label).alias("label")).dropna().distinct()
    sizes = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    draw = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    chosen = F.lit(False)
    for value in (0, 1):
        share = rows_per_class / max(sizes.get(value, 0), 1)
        chosen = chosen | ((F.col("label") == value) & (draw < share))
    # at most a few thousand rows by the shares above, so the broadcast is small at any size
    sample = (documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
              .join(F.broadcast(labels.where(chosen)), "key").where("length(text) > 0")
              .select("label", "text").distinct().toPandas())
    sample = sample.sort_values(["label", "text"], ignore_index=True)
    order = np.random.default_rng(seed).permutation(len(sample))
    texts = [sample["text"][i].encode() for i in order]
    good = sample["label"].to_numpy(int)[order] == 1
    filling = np.arange(len(texts)) % 3 < 2
    model = QualityModel(*(_dictionary([t for t, g, f in zip(texts, good, filling) if f and g == side],
                                       dictionary_bytes) for side in (True, False)))
    rest = np.flatnonzero(~filling)
    if len(set(good[rest])) < 2:
        return model
    differences = np.array([model.difference(texts[i]) for i in rest])
    # both classes weigh as in the labels, whatever their share of the sample
    share = sizes[1] / (sizes[0] + sizes[1])
    wanted = good[rest]
    weights = np.where(wanted, share / wanted.mean(), (1 - share) / (1 - wanted.mean()))
    slope, offset = _logistic(differences, wanted, weights)
    return QualityModel(model.good, model.bad, slope, offset)


def _dictionary(texts: list[bytes], size: int) -> bytes:
    """An equal share of every text, up to ``size`` bytes in all, in passages spread over the whole text."""
    passage = size // max(len(texts), 1) + 1
    spare, parts = 0, []
    for text in sorted(texts, key=len):
        wanted = min(passage + spare, len(text))
        count = -(-wanted // PASSAGE_BYTES)
        each = wanted // max(count, 1)
        starts = [i * (len(text) - each) // max(count - 1, 1) for i in range(count)]
        parts += [text[a : a + each] for a in starts]
        spare += passage - wanted
    return b"\n".join(parts)[:size]


def _logistic(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Weighted logistic regression on one feature by Newton's method, lightly regularised."""
    scale = x.std() or 1.0
    inputs, beta = np.stack([x / scale, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ beta, -30, 30)))
        slope = inputs.T @ (weights * (p - y)) + 0.01 * beta
        bend = (inputs * (weights * p * (1 - p))[:, None]).T @ inputs + 0.01 * np.eye(2)
        beta = beta - np.clip(np.linalg.solve(bend, slope), -2, 2)
    return float(beta[0] / scale), float(beta[1])


def quality_score(text: Column, model: QualityModel) -> Column:
    """The probability (0 to 1) that each whole text is good; null reads as empty."""
    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            data, offsets = text_buffers(texts)
            data = memoryview(data)
            yield pa.array(model.probability(np.array(
                [model.difference(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:])])))

    return scored(text)
