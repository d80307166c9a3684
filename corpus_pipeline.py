"""Corpus preprocessing pipeline: filter, deduplicate, redact, mix and tokenise documents.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the
last preserve the input columns, including extra columns of any name. Empty input produces empty
output. Very long texts are processed without truncation, at a cost proportional to their length.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemesh.llm import queries
from tastemesh.llm.secret_scan import redact_secrets
from tastemesh.llm.simhash import drop_near_duplicates
from tastemesh.llm.staging import (
    ensure_small_batches,
    materialize_to_parquet,
    with_row_position,
)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labels in ``sf_dir``.

    Null texts are treated as empty. Duplicate rows are either all kept or all dropped.
    """
    return ensure_small_batches(
        queries.toxicity_model(spark, sf_dir).without_toxic(docs), "accepted"
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each near-duplicate group.

    Exact duplicates form a group, as do all texts that contain no words.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``.

    All rows are preserved, including duplicates. Null texts are left unchanged.
    """
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to meet per-source targets, and order the result.

    Texts with no words are dropped, null is treated as a regular source, and duplicate rows count
    as separate documents.
    """
    return queries.build_standard_mix(docs, keep=("*",)).whole_documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row, returning its token ids and digests of the ids and the decoded text.

    Null texts produce no tokens. ``position`` is the row's index in the stored order of the mix;
    duplicate rows get distinct positions.
    """
    encoded_df = queries.round_trip(with_row_position(docs, "doc_id", "text"))
    columns = "doc_id", *queries.token_digest_columns(), "ids", "position"
    return ensure_small_batches(encoded_df.select(*columns), "token-ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("secret_scans", redact),
    ("source_mixing", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising to Parquet between stages."""
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
