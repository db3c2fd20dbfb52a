"""Column expressions and joins shared by the document operators."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellweave.session import settings

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DIGEST_BYTES = 16


def sanitize_text(column: str = "text") -> Column:
    """Return the text used by all operators: null becomes empty and invalid UTF-8 is replaced."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def digest(value: Column | str) -> Column:
    """Return the SHA-256 hash truncated to ``DIGEST_BYTES`` bytes, for use as a join key."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 2 * DIGEST_BYTES))


def row_key() -> Column:
    """Return a non-null join key that is equal only for rows with the same ID and text.

    Its first ``DIGEST_BYTES`` bytes depend only on the text.
    """
    id_string = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return F.concat(digest(sanitize_text()), id_string.cast("binary"))


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def join_by_key(docs: DataFrame, results: DataFrame, how: str = "inner") -> DataFrame:
    """Sort-merge join on ``key``. ``results`` grows with the corpus, so it is never broadcast."""
    return docs.join(results.hint("merge"), "key", how)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete each materialized step's shuffle files immediately so that they do not accumulate."""
    return settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}
    )
