"""Small synthetic corpora and helpers for the document tests."""

import os
import random
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.datasets import get_test_data_dir
from tests.support import table

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
INTERNAL_COLUMN_NAMES = (
    *(
        "key",
        "row",
        "spans",
        "words",
        "count",
        "label",
        "node",
        "draw",
        "tokens",
        "ids",
    ),
    *(
        "score",
        "kept",
        "slot",
        "found",
        "fingerprint",
        "n_words",
        "failed_bits",
        "odd.name",
    ),
)

Doc = tuple[int | None, str | None]


def generate_text(seed: int, num_words: int) -> str:
    """Generate ``num_words`` random words in sentences and lines, with almost no repeated n-grams."""
    rng = random.Random(seed)
    syllables = [
        "an",
        "ber",
        "co",
        "dé",
        "el",
        "fi",
        "gu",
        "ho",
        "in",
        "jo",
        "ka",
        "lu",
        "mö",
    ]
    separators = [*[" "] * 20, ", ", ". ", ".\n"]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(num_words)
    ]
    return (
        "".join(word + rng.choice(separators) for word in words[:-1]) + words[-1] + "."
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in ``text`` with unique placeholders."""
    words = split_words(text)
    for pos in random.Random(seed).sample(range(len(words)), num_replacements):
        words[pos] = f"edit{seed}x{pos}"
    return " ".join(words)


def count_shingles(text: str | None, width: int) -> Counter:
    words = split_words(text)
    return Counter(
        tuple(words[pos : pos + width]) for pos in range(max(len(words) - width + 1, 1))
    )


def weighted_jaccard(left: Counter, right: Counter) -> float:
    intersection_size = (left & right).total()
    return intersection_size / (left.total() + right.total() - intersection_size)


EDGE_CASE_DOCS: list[Doc] = [
    (1, generate_text(1, 120)),
    (2, None),
    (3, ""),
    (4, " \t\n\x0b\x0c\r "),
    (5, "word"),
    (6, generate_text(6, 80)),
    (6, generate_text(6, 80)),
    (7, generate_text(7, 60)),
    (7, generate_text(8, 70)),
    (None, generate_text(9, 90)),
    (None, None),
    (
        -8,
        "  Two spaces  ▁ 漢字 🙂 é \x00 İΣ <|endoftext|> it's" + " " * 40 + "end\r\n",
    ),
    (9, "spam and eggs " * 400),
    (10, generate_text(10, 30_000)),
    (11, "x" * 5000),
    (2**62, generate_text(12, 55)),
]


def create_documents_df(
    spark: SparkSession, docs: Iterable[Doc], sources: Iterable = ()
) -> DataFrame:
    """Create a multi-partition documents DataFrame. Missing sources default to null."""
    source_iter = iter(sources)
    rows = [
        (doc_id, text, None, next(source_iter, None), text and len(text) or None)
        for doc_id, text in docs
    ]
    return table(spark, rows, SCHEMA).coalesce(3)


def add_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    extra_columns = {name: F.lit(name) for name in INTERNAL_COLUMN_NAMES}
    return docs_df.withColumns(
        {**extra_columns, "address": F.create_map(F.lit("host"), F.lit("none"))}
    )


def collect_multiset(rows: Iterable) -> Counter:
    """Return rows as a multiset, so comparisons ignore order but count duplicates."""
    return Counter(repr(tuple(row)) for row in rows)


def read_test_rows(name: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{get_test_data_dir(scale)}/{name}.parquet").to_pylist()


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
