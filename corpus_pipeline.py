"""Convert raw documents to token ids: filter, deduplicate, redact, mix and encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's output. All but the
last preserve their input columns. Null text is treated as empty, ids may be null or duplicated, and
empty input produces empty output; see the operators for details.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from cellweave.llm.columns import eager_shuffle_cleanup
from cellweave.llm.mixing import mix_sources
from cellweave.llm.near_duplicates import drop_near_duplicates
from cellweave.llm.quality_rules import filter_by_policy
from cellweave.llm.queries import documents
from cellweave.llm.secret_scan import redact_secrets
from cellweave.llm.sentence_pieces import encode_pieces
from cellweave.plans.lineage import IterationCheckpointer
from cellweave.session import build_session
from cellweave.sources.files import require_paths_absent


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality policy, including null and empty ones."""
    return filter_by_policy(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id from each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder, keeping all rows and leaving clean ones unchanged."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total size."""
    return mix_sources(docs, with_placement=False)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row of the mixture, returning ``(doc_id, n_tokens, ids, decoded)``."""
    return encode_pieces(docs, decoded=True)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("near_duplicates", deduplicate),
    ("secret_scan", redact),
    ("source_mixing", mix),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``.

    Each stage's output is written as Parquet to the shared checkpoint folder and read back, so
    losing an executor never forces earlier stages to be recomputed.
    """
    docs = documents(spark, sf_dir)
    checkpointer = IterationCheckpointer()
    with eager_shuffle_cleanup(spark):
        for _, stage in STAGES:
            docs, _ = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline on a data folder, and save the encoded mixture as a new Parquet table."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    require_paths_absent(spark, args.output)
    run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
