"""Document fingerprints by consistent weighted sampling (Ioffe, 2010), without a shuffle.

A text is a bag of terms, weighted by their counts. Each sample picks one term and a level below
its weight, using gamma variates that depend only on the term. Two texts then match on a sample with
probability equal to their generalised Jaccard similarity: the sum of the per-term minimum counts
divided by the sum of the maximum counts.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellweave.functions.indices import require_positive
from cellweave.llm.batches import ColumnBatch, map_chunks
from cellweave.llm.columns import sanitize_text
from cellweave.llm.hashing import TermBags, binary_array, mix, shingle_bags

NUM_SAMPLES = 128
# Two different samples collide with probability 1 in 65,536.
SAMPLE_BYTES = 2
DRAWS_PER_SAMPLE = 5


def compute_fingerprints(
    docs: DataFrame,
    texts: Mapping[str, str] | None = None,
    keep: Sequence[str] = ("doc_id",),
    samples: int = NUM_SAMPLES,
    term_words: int = 1,
) -> DataFrame:
    """Return the ``keep`` columns and a binary ``fingerprint`` column for each row's text.

    To fingerprint several columns, pass ``texts`` mapping output names to text columns. A term is
    a shingle of ``term_words`` words. A fingerprint depends only on the text's terms, so identical
    texts share a fingerprint, as do all texts without words, including nulls. Fingerprint size is
    independent of text length.
    """
    require_positive(samples=samples, term_words=term_words)
    texts = dict(texts or {"fingerprint": "text"})

    def fingerprint_chunk(chunk: pa.RecordBatch) -> ColumnBatch:
        encoded = pa.concat_arrays([chunk[name] for name in texts]).dictionary_encode()
        hashes = weighted_samples(shingle_bags(encoded.dictionary, term_words), samples)
        fingerprints = binary_array(
            hashes.ravel(), samples * np.arange(len(hashes) + 1)
        )
        columns = {name: chunk[name] for name in keep}
        for index, name in enumerate(texts):
            columns[name] = fingerprints.take(
                encoded.indices.slice(index * len(chunk), len(chunk))
            )
        return columns

    df = docs.select(
        *keep, *(sanitize_text(column).alias(name) for name, column in texts.items())
    )
    types = {**dict(df.dtypes), **dict.fromkeys(texts, "binary")}
    return map_chunks(
        df,
        fingerprint_chunk,
        ", ".join(f"`{name}` {dtype}" for name, dtype in types.items()),
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching samples between two fingerprints, from 0 to 1."""

    def matches_at(pos: Column) -> Column:
        return F.substring(left, pos, SAMPLE_BYTES) == F.substring(
            right, pos, SAMPLE_BYTES
        )

    starts = F.sequence(F.lit(1), F.length(left), F.lit(SAMPLE_BYTES))
    return F.size(F.filter(starts, matches_at)) * SAMPLE_BYTES / F.length(left)


def weighted_samples(bags: TermBags, samples: int) -> np.ndarray:
    """Return a row of hashed samples per bag, evaluating each distinct (term, weight) pair once."""
    pair_hashes = mix(bags.terms) + bags.counts.astype(np.uint64)
    _, unique_idx, inverse_idx = np.unique(
        pair_hashes, return_index=True, return_inverse=True
    )
    terms = bags.terms[unique_idx]
    log_weights = np.log(bags.counts[unique_idx].astype(np.float32))
    pair_ids = np.arange(len(terms), dtype=np.int64)
    multipliers = mix(np.arange(samples * DRAWS_PER_SAMPLE, dtype=np.uint64)) | 1

    sample_hashes = np.empty((len(bags.first) - 1, samples), f"<u{SAMPLE_BYTES}")
    for sample, sample_multipliers in enumerate(
        multipliers.reshape(samples, DRAWS_PER_SAMPLE)
    ):
        uniform = [
            _hash_to_uniform(terms, multiplier) for multiplier in sample_multipliers
        ]
        step = -np.log(uniform[0] * uniform[1])
        scale = -np.log(uniform[2] * uniform[3])
        level = np.floor(log_weights / step + uniform[4])
        arrival = scale * np.exp(step * (uniform[4] - level - 1))
        # Positive floats sort like their bit patterns, so packing in the index gives the argmin.
        packed = arrival.view(np.int32).astype(np.int64) << 32 | pair_ids
        argmin = np.minimum.reduceat(packed.take(inverse_idx), bags.first[:-1]) & (
            2**32 - 1
        )
        sample_hashes[:, sample] = mix(
            terms[argmin] ^ mix(level[argmin].astype(np.uint64))
        )
    return sample_hashes


def _hash_to_uniform(terms: np.ndarray, multiplier: np.uint64) -> np.ndarray:
    """Map each term to a number strictly between 0 and 1 with a multiply-shift hash."""
    odd_hashes = (terms * multiplier >> 40).astype(np.int32) | 1
    return odd_hashes.astype(np.float32) * np.float32(2**-24)
