"""Language identification from averaged hashed subword embeddings.

Subwords are runs of two to four UTF-8 bytes within a word, in lower case, with
word edges marked. Each hashes to a bucket with a small vector; a text is the
mean of its subwords' vectors, classified by a linear softmax layer. Both are
trained together by stochastic gradient descent on a bounded sample of labelled
texts. As the layers are linear, a trained model folds into one table of scores
per bucket and language, so whole texts are scored at the cost of a table lookup
per subword.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.buffers import bound_batches, chunks, text_buffers

BUCKET_BITS = 16
UNDETERMINED = "und"

# Bytes that make up words, in lower case; all others are word edges.
_LETTERS = np.zeros(256, np.uint32)
_LETTERS[range(97, 123)] = _LETTERS[range(65, 91)] = range(97, 123)
_LETTERS[128:] = range(128, 256)


@dataclass(frozen=True)
class LanguageModel:
    """Scores per subword bucket and language, with the calibration of the confidence."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    sharpness: float
    least_confidence: float

    def probabilities(self, sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
        logits = (sums / np.maximum(counts, 1)[:, None] + self.bias) * self.sharpness
        return _softmax(logits)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def subword_buckets(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each subword length, where subwords start in ``data`` and their buckets."""
    codes = _LETTERS[data]
    inner = codes != 0
    rolled = codes
    for n in (2, 3, 4):
        rolled = rolled[:-1] * np.uint32(0x01000193) + codes[n - 1 :]
        whole = inner[1 : len(rolled) + 1]
        if n > 2:
            whole = whole & inner[n - 2 : n - 2 + len(rolled)]
            if n > 3:
                whole = whole & inner[2 : 2 + len(rolled)]
        else:
            whole = whole | inner[: len(rolled)]
        at = np.flatnonzero(whole)
        yield at, (rolled[at] * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)


def _score_texts(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    data, offsets = text_buffers(texts)
    out = np.zeros((len(texts), len(model.languages)))
    for first, last in chunks(offsets):
        # one edge byte after each text keeps subwords within it
        bounds = offsets[first : last + 1] - offsets[first]
        piece = np.insert(data[offsets[first] : offsets[last]], bounds[1:], 32)
        bounds = bounds + np.arange(len(bounds))
        sums, counts = np.zeros((last - first, len(model.languages))), np.zeros(last - first)
        for at, buckets in subword_buckets(piece):
            cuts = np.searchsorted(at, bounds)
            counts += np.diff(cuts)
            filled = np.flatnonzero(np.diff(cuts))
            if len(filled):
                sums[filled] += np.add.reduceat(model.scores[buckets], cuts[filled], axis=0)
        out[first:last] = model.probabilities(sums, counts)
    return out


def train_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang", *,
                         rows_per_language: int = 600, dimensions: int = 16, epochs: int = 8,
                         rejected_share: float = 0.001, seed: int = 7) -> LanguageModel:
    """Fit a model on about ``rows_per_language`` texts of each language.

    Rows without text or language teach nothing. A fifth of the sample is kept
    apart to calibrate: it sets how sharp the probabilities are and the
    confidence below which a prediction is rejected, so that about
    ``rejected_share`` of the texts it recognises rightly would go.
    """
    bound_batches(labelled.sparkSession)
    labelled = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        raise ValueError("no labelled texts to learn languages from")
    shares = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, rows_per_language / n)))
    draw = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    sample = labelled.where(draw < shares[F.col("lang")]).toPandas()
    sample = sample.sort_values(["lang", "text"], ignore_index=True)
    languages, rng = sorted(sizes), np.random.default_rng(seed)
    targets = np.searchsorted(languages, sample["lang"].to_numpy(str))
    texts = [t.encode() for t in sample["text"]]
    order = rng.permutation(len(texts))
    held, order = order[: len(order) // 5], order[len(order) // 5 :]

    table = rng.normal(0, 0.1, (1 << BUCKET_BITS, dimensions))
    weights, bias = np.zeros((dimensions, len(languages))), np.zeros(len(languages))
    for epoch in range(epochs):
        rate = 0.5 * (1 - epoch / epochs)
        for i in rng.permutation(order):
            # whole texts and short passages in turn, so that short texts are learned too
            text_bytes = texts[i]
            if (i + epoch) % 2:
                start = int(rng.integers(0, len(text_bytes) + 1))
                text_bytes = text_bytes[start : start + int(rng.integers(10, 200))]
            buckets, counts = _bucket_counts(text_bytes)
            if not len(buckets):
                continue
            shares_of_text = counts / counts.sum()
            mean = shares_of_text @ table[buckets]
            error = _softmax(mean @ weights + bias)
            error[targets[i]] -= 1
            back = weights @ error
            weights -= rate * np.outer(mean, error)
            bias -= 0.1 * rate * error
            table[buckets] -= rate * len(buckets) ** 0.5 * shares_of_text[:, None] * back
    model = LanguageModel(languages, (table @ weights).astype(np.float32), bias, 1.0, 0.0)
    return _calibrated(model, [texts[i] for i in held], targets[held], rejected_share)


def _bucket_counts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(text + b" ", np.uint8)
    if len(data) < 5:
        data = np.concatenate([data, np.full(5 - len(data), 32, np.uint8)])
    return np.unique(np.concatenate([b for _, b in subword_buckets(data)]), return_counts=True)


def _calibrated(model: LanguageModel, texts: list[bytes], targets: np.ndarray,
                rejected_share: float) -> LanguageModel:
    if not texts:
        return model
    column = pa.array([t.decode() for t in texts])
    best = (np.inf, model, np.zeros(0))
    for sharpness in 2.0 ** np.arange(-3, 3.5, 0.5):
        tried = LanguageModel(model.languages, model.scores, model.bias, float(sharpness), 0.0)
        found = _score_texts(column, tried)
        loss = -np.log(np.maximum(found[np.arange(len(texts)), targets], 1e-9)).mean()
        if loss < best[0]:
            best = (loss, tried, found)
    _, tried, found = best
    right = found.max(axis=1)[found.argmax(axis=1) == targets]
    # half way to mere guessing below the weakest right answers
    guess = 1 / len(model.languages)
    least = guess + (float(np.quantile(right, rejected_share)) - guess) / 2 if len(right) else guess
    return LanguageModel(model.languages, tried.scores, tried.bias, tried.sharpness, least)


def predict_language(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang``, ``score`` (0 to 1) and ``accepted`` for each whole text.

    Null texts and texts without a letter give ``und``, 0 and not accepted.
    Predictions less sure than the model's least confidence are not accepted.
    """
    @F.arrow_udf("struct<lang:string,score:double>")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = _score_texts(texts, model)
            names = pa.array(model.languages).take(pa.array(found.argmax(axis=1)))
            yield pa.StructArray.from_arrays([names, pa.array(found.max(axis=1))], ["lang", "score"])

    found, readable = scored(text), F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.struct(
        F.when(readable, found["lang"]).otherwise(UNDETERMINED).alias("lang"),
        F.when(readable, found["score"]).otherwise(0.0).alias("score"),
        (readable & (found["score"] >= model.least_confidence)).alias("accepted"),
    )
