"""A quality classifier that compares how well two zstandard dictionaries compress a text.

One dictionary is trained on good text and one on bad. A text's *margin* is the difference between
its two compressed sizes per input byte, and a logistic curve maps that to the probability of being
good. Fitting reads a bounded sample; scoring is a single pass without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cellweave.functions.indices import require_positive
from cellweave.llm.batches import ColumnBatch, map_chunks
from cellweave.llm.columns import sanitize_text
from cellweave.plans.lineage import materialize_with_metrics

# Per-class row and byte limits for the training sample.
SAMPLE_ROWS = 2000
SAMPLE_BYTES = 8 * 2**20
DICTIONARY_BYTES = 110 * 2**10
COMPRESSION_LEVEL = 3
# Compress in slices; otherwise a long text would match against itself instead of the dictionary.
SLICE_BYTES = 512
NUM_FOLDS = 4
NEWTON_STEPS = 50


@dataclass(frozen=True)
class CompressionModel:
    """The dictionaries for labels 0 and 1, and the logistic calibration of the margin."""

    dictionaries: tuple[bytes, bytes]
    slope: float
    intercept: float


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> CompressionModel:
    """Train on ``labels``, a table of ``doc_id`` and ``label``: 1 for good and 0 for bad.

    For each class, distinct full texts are sampled in hash order, up to ``sample_rows`` and
    ``sample_bytes``; texts over a quarter of the byte limit are skipped. Class priors use all
    labelled rows, and the calibration is fitted on out-of-fold margins. Null IDs, other labels and
    IDs with conflicting labels are ignored. If either class has fewer than two sampled texts,
    every score is the smoothed positive rate.
    """
    require_positive(sample_rows=sample_rows, sample_bytes=sample_bytes)
    samples, counts = _sample_training_texts(docs, labels, sample_rows, sample_bytes)
    prior = (counts[1] + 1) / (sum(counts) + 2)
    if min(map(len, samples)) < 2:
        return CompressionModel((b"", b""), 0.0, float(np.log(prior / (1 - prior))))

    holdout = ([], [])
    for fold in range(NUM_FOLDS):
        train = [
            [text for n, text in enumerate(texts) if n % NUM_FOLDS != fold]
            for texts in samples
        ]
        dictionaries = tuple(map(_train_dictionary, train))
        for margins, texts in zip(holdout, samples):
            margins.extend(compute_margins(texts[fold::NUM_FOLDS], dictionaries))
    return CompressionModel(
        tuple(map(_train_dictionary, samples)), *_calibrate(*holdout, prior)
    )


def score_quality(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """Return ``(doc_id, margin, score)`` for every row, based only on its full text.

    Scores range from 0 to 1. Null or empty text has a margin of 0.
    """

    def score_chunk(chunk: pa.RecordBatch) -> ColumnBatch:
        margin = compute_margins(chunk["text"].to_pylist(), model.dictionaries)
        probability = _logistic(model.slope * margin + model.intercept)
        return {"doc_id": chunk["doc_id"], "margin": margin, "score": probability}

    texts = docs.select("doc_id", sanitize_text().cast("binary").alias("text"))
    return map_chunks(texts, score_chunk, "doc_id bigint, margin double, score double")


def compute_margins(
    texts: Sequence[bytes], dictionaries: Sequence[bytes]
) -> np.ndarray:
    """Return the bytes saved by the good dictionary over the bad one, per byte of each text."""
    slices = [
        [text[pos : pos + SLICE_BYTES] for pos in range(0, len(text), SLICE_BYTES)]
        for text in texts
    ]
    sizes = []
    for content in dictionaries:
        dictionary = zstandard.ZstdCompressionDict(content)
        compress = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL, dictionary, write_dict_id=False
        ).compress
        sizes.append([sum(len(compress(part)) for part in parts) for parts in slices])
    return np.subtract(*sizes) / np.maximum([len(text) for text in texts], 1)


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> tuple[list[list[bytes]], list[int]]:
    """Return texts and row counts per label, sampling on hash and size to avoid shuffling text."""
    valid_labels = (
        labels.where("doc_id is not null and label in (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr("if(min(label) = max(label), min(label), null) as label"))
    )
    texts = docs.select("doc_id", sanitize_text().alias("text")).withColumn(
        "draw", F.xxhash64("text")
    )
    sizes = texts.select("doc_id", "draw", F.octet_length("text").alias("n_bytes"))
    filters = [F.col("label") == label for label in (0, 1)]
    labelled, metrics = materialize_with_metrics(
        sizes.join(valid_labels.hint("merge"), "doc_id"),
        counts=F.array(*map(F.count_if, filters)),
    )

    sampled_hashes = []
    for in_class in filters:
        eligible = labelled.where(
            in_class & F.col("n_bytes").between(1, max_bytes // NUM_FOLDS)
        )
        rows = _collect_lowest_hashes(
            eligible.select("draw", "n_bytes").distinct(), max_rows
        )
        totals = accumulate(row.n_bytes for row in rows)
        sampled_hashes.append(
            [row.draw for row, total in zip(rows, totals) if total <= max_bytes]
        )
    in_list = ", ".join(f"{h}L" for hashes in sampled_hashes for h in hashes) or "null"
    text_by_hash = dict(
        texts.where(f"draw in ({in_list})").select("draw", "text").distinct().collect()
    )
    samples = [[text_by_hash[h].encode() for h in hashes] for hashes in sampled_hashes]
    return samples, metrics["counts"]


def _collect_lowest_hashes(df: DataFrame, count: int) -> list[Row]:
    """Collect the ``count`` rows with the lowest hashes.

    Hashes are uniform, so a loose pre-filter saves most partitions from sending their lowest rows.
    """
    fraction = (2 * count + 100) / max(df.count(), 1)
    return (
        df.where(F.col("draw") / 2.0**64 + 0.5 <= fraction).orderBy("draw").take(count)
    )


def _train_dictionary(texts: list[bytes]) -> bytes:
    try:
        trained = zstandard.train_dictionary(
            DICTIONARY_BYTES, texts, k=64, d=8, level=COMPRESSION_LEVEL
        )
    except zstandard.ZstdError:
        # Too few texts to train on, so fall back to using them as a raw-content dictionary.
        return b"\n".join(texts)
    return trained.as_bytes()


def _calibrate(
    bad: list[float], good: list[float], prior: float
) -> tuple[float, float]:
    """Fit Platt scaling by Newton's method, reweighting the classes to match their priors."""
    sizes = np.array([len(bad), len(good)])
    inputs = np.column_stack([[*bad, *good], np.ones(sizes.sum())])
    targets = np.repeat([1 / (len(bad) + 2), (len(good) + 1) / (len(good) + 2)], sizes)
    weights = np.repeat(np.array([1 - prior, prior]) / sizes, sizes)

    def loss(coefs: np.ndarray) -> float:
        return weights @ (np.logaddexp(0, inputs @ coefs) - targets * (inputs @ coefs))

    coefs = np.zeros(2)
    for _ in range(NEWTON_STEPS):
        fitted = _logistic(inputs @ coefs)
        hessian = inputs.T * (weights * fitted * (1 - fitted)) @ inputs
        step = np.linalg.pinv(hessian) @ (inputs.T @ (weights * (targets - fitted)))
        coefs = min((coefs + step / 2**halvings for halvings in range(8)), key=loss)
    return float(coefs[0]), float(coefs[1])


def _logistic(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
