"""Queries that run the document operators on a data directory's tables and return compact results.

Where an operator returns texts or token ids, its query returns their digests, so results can be
compared across runs and tools without transferring the corpus. Each ``_SQL`` constant is a
brute-force DuckDB reference implementation of the corresponding query.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellweave.llm.columns import WORD_PATTERN, words
from cellweave.llm.compression_classifier import fit_classifier, score_quality
from cellweave.llm.mixing import PLACEMENT_COLUMNS, mix_sources
from cellweave.llm.near_duplicates import near_duplicate_classes
from cellweave.llm.quality_rules import BASE_POLICY, apply_policy, evaluate_rules
from cellweave.llm.sentence_pieces import encode_pieces
from cellweave.llm.sharding import write_shards
from cellweave.llm.substrings import remove_repeated_passages
from cellweave.llm.token_files import read_token_files, write_token_files
from cellweave.plans.lineage import materialize
from cellweave.queries.inputs import resolve_output_folder
from cellweave.sources.tables import read_table

END_OF_DOCUMENT_ID = 2

_NUMBERED_WORDS_CTE = f"""texts AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id, text FROM documents
),
places AS (
    SELECT n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT n, regexp_extract_all(text, '{WORD_PATTERN}') AS words FROM texts)
)"""


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return read_table(spark, data_dir, "documents")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    return encode_pieces(documents(spark, data_dir), packed=True, decoded=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the materialized rule results with pass/fail flags for the base and current policies."""
    rule_results = materialize(evaluate_rules(documents(spark, data_dir)))
    flagged = apply_policy(rule_results).withColumn(
        "base_failed", ~BASE_POLICY.keeps(rule_results.failed_bits)
    )
    base_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    leading_cols = ["doc_id", *base_cols, "kept"]
    return flagged.select(
        *leading_cols, *(name for name in flagged.columns if name not in leading_cols)
    )


def document_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus to size-bounded shards and read back each document's shard assignment."""
    sharded = write_shards(
        documents(spark, data_dir), resolve_output_folder(spark, output)
    )
    return sharded.selectExpr(
        "doc_id", "shard", "depth", "substr(bin(shard), 2) prefix", "n_bytes"
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in repeated passages and a digest of the rest."""
    digest = F.sha2(F.concat_ws(" ", words(F.col("text"))), 256).alias("kept_sha256")
    cleaned = remove_repeated_passages(documents(spark, data_dir))
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


REPEATED_PASSAGE_REMOVAL_SQL = f"""WITH {_NUMBERED_WORDS_CTE},
windows AS (
    SELECT *, if(count(*) OVER ahead = 35, string_agg(word, ' ') OVER ahead, NULL) AS phrase
    FROM places
    WINDOW ahead AS (PARTITION BY n ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
counted AS (SELECT n, place, word, count(phrase) OVER (PARTITION BY phrase) AS copies FROM windows),
judged AS (
    SELECT *, max(copies) OVER (PARTITION BY n ORDER BY place ROWS 34 PRECEDING) > 1 AS removed
    FROM counted
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) kept_sha256
FROM texts LEFT JOIN judged USING (n) GROUP BY n, doc_id"""


def token_file_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus to token files and read back each document's offset and checksum."""
    output_dir = resolve_output_folder(spark, output)
    write_token_files(documents(spark, data_dir), output_dir, END_OF_DOCUMENT_ID)
    tokenized = read_token_files(spark, output_dir, packed=True)
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out a third of the labels."""
    is_held_out = F.expr("crc32(string(doc_id)) % 3 <=> 1")
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality as label"
    )
    docs = documents(spark, data_dir)
    return score_quality(docs, fit_classifier(docs, labels.where(~is_held_out))).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) as predicted"),
        "margin",
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its class of exact and near duplicates."""
    return near_duplicate_classes(documents(spark, data_dir))


DUPLICATE_CLASSES_SQL = f"""WITH RECURSIVE {_NUMBERED_WORDS_CTE},
shingles AS (
    SELECT n, coalesce(string_agg(word, ' ') OVER ahead, '') AS shingle
    FROM texts LEFT JOIN places USING (n)
    WINDOW ahead AS (PARTITION BY n ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(word) OVER ahead = 5 OR coalesce(place, 1) = 1
),
bags AS (
    SELECT n, shingle, count(*) AS weight, sum(count(*)) OVER (PARTITION BY n) AS total
    FROM shingles GROUP BY n, shingle
),
pairs AS (
    SELECT a.n, b.n AS other, a.total + b.total AS total, sum(least(a.weight, b.weight)) AS shared
    FROM bags a JOIN bags b USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (SELECT n, other FROM pairs WHERE shared >= 0.8 * (total - shared)),
reached AS (FROM links UNION SELECT r.n, l.other FROM reached r JOIN links l ON l.n = r.other)
SELECT own.doc_id, min(member.doc_id) AS class_id, count(*) AS class_size
FROM reached JOIN texts own USING (n) JOIN texts member ON member.n = other
GROUP BY own.n, own.doc_id"""


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the read schedule of a temperature-sampled mixture, with one row per document read."""
    return mix_sources(documents(spark, data_dir)).select(
        "doc_id", "source", *PLACEMENT_COLUMNS
    )
