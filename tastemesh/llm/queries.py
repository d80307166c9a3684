"""Predefined corpus queries, each taking a Spark session and a directory of Parquet tables.

They read ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding), and return digests instead of
long texts.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemesh.llm import quality
from tastemesh.llm.bpe import BytePairCodec
from tastemesh.llm.language_model import TrigramModel
from tastemesh.llm.lexical_search import LexicalIndex
from tastemesh.llm.mixing import Mix, mix_sources, assign_cyclic_weights
from tastemesh.llm.secret_scan import BASE_RULES, find_secrets
from tastemesh.llm.sharding import assign_shards
from tastemesh.llm.simhash import group_near_duplicates
from tastemesh.llm.staging import ensure_small_batches
from tastemesh.llm.substrings import remove_repeated_passages
from tastemesh.llm.top_k import ImpactIndex, quantize_embeddings
from tastemesh.llm.toxicity import THRESHOLD, ToxicityModel
from tastemesh.llm.words import text_or_empty
from tastemesh.sources.tables import get_table_path

TOKENIZER_FILE = "word_bpe_49k.json"
SOURCE_WEIGHTS = (5, 2, 1)
MIX_TOTAL = 1.5
MIX_EPOCHS = 2
QUERY_SAMPLE_INTERVAL = 50
NUM_NEIGHBOURS = 5
NUM_SHARDS = 40


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from a data directory."""
    return spark.read.parquet(get_table_path(data_dir, "documents"))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the ``labels`` table, holding out one of five folds."""
    labels_df = spark.read.parquet(get_table_path(data_dir, "labels"))
    return ToxicityModel.fit(
        read_documents(spark, data_dir), labels_df.filter(~_in_fold(0, 5))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity from 0 to 1, and flag whether it was held out of training."""
    score = toxicity_model(spark, data_dir).score(F.col("text"))
    scored_df = read_documents(spark, data_dir).select(
        "doc_id", _in_fold(0, 5).alias("held_out"), score.alias("score")
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return ensure_small_batches(scored_df, "toxicity").withColumn(
        "predicted", predicted
    )


def round_trip(documents_df: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Replace ``text`` with its token ``ids`` and their ``decoded`` text.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    result_struct = BytePairCodec(documents_df.sparkSession, path).round_trip(
        F.col("text")
    )
    return (
        documents_df.withColumn("text", result_struct)
        .select("*", "text.*")
        .drop("text")
    )


def token_digest_columns() -> list[Column]:
    """Build columns for the token count and SHA-256 digests of both ``round_trip`` outputs."""
    return [
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    encoded_df = round_trip(read_documents(spark, data_dir).select("doc_id", "text"))
    return ensure_small_batches(
        encoded_df.select("doc_id", *token_digest_columns()), "token-digests"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with base-rule counts and a digest."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans_by_kind(*base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups_df = group_near_duplicates(read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's trigram and unigram log10 probability, training on 6 of 7 folds."""
    documents_df = read_documents(spark, data_dir)
    model = TrigramModel.fit(documents_df.filter(~_in_fold(2, 7)))
    return ensure_small_batches(model.score(documents_df), "text-scores").select(
        "doc_id",
        _in_fold(2, 7).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words that passage deduplication removes from each document, and hash the rest."""
    dedup_stats_df = remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )
    return ensure_small_batches(dedup_stats_df, "passage-losses")


def build_standard_mix(
    documents_df: DataFrame, keep: tuple[str, ...] = ("doc_id",)
) -> Mix:
    """Build a mix 1.5x the corpus size, with cyclic source weights 5, 2, 1 and at most 2 epochs."""
    weights = assign_cyclic_weights(documents_df, SOURCE_WEIGHTS)
    return mix_sources(documents_df, weights, MIX_TOTAL, MIX_EPOCHS, keep)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words the standard mix takes from each document, and its source's target."""
    return build_standard_mix(read_documents(spark, data_dir)).usage()


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by integer inner product."""
    vectors_df = quantize_embeddings(
        spark.read.parquet(get_table_path(data_dir, "embeddings"))
    )
    return ImpactIndex(vectors_df).search(
        vectors_df.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), NUM_NEIGHBOURS
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of similar byte size, co-locating identical texts."""
    keep = "doc_id", F.crc32(text_or_empty().cast("binary")).alias("text_crc32")
    return assign_shards(read_documents(spark, data_dir), NUM_SHARDS, keep=keep).select(
        "row.doc_id",
        "size",
        "row.text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item by lexical search."""
    benchmark_df = spark.read.parquet(get_table_path(data_dir, "benchmark"))
    return LexicalIndex(read_documents(spark, data_dir)).search(benchmark_df)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from 0 to 1, training on 4 of 5 folds of positive labels."""
    labels_df = spark.read.parquet(get_table_path(data_dir, "labels"))
    trusted_df = labels_df.filter((F.col("quality") == 1) & ~_in_fold(0, 5))
    scores_df = quality.QualityModel.fit(
        read_documents(spark, data_dir), trusted_df
    ).corpus_scores()
    predicted = (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted")
    return scores_df.select(
        "doc_id", _in_fold(0, 5).alias("held_out"), "score", predicted
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Test fold membership by a deterministic hash of ``doc_id``. Null ids are in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)
