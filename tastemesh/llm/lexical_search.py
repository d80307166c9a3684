"""Exact top-k lexical search with integer BM25 scores.

Terms are ASCII-lowercased runs of ASCII letters, digits and non-ASCII characters. The index is
partitioned by document into small segments, so indexing needs no shuffle and a frequent term's
postings are never gathered in one place. Corpus statistics are aggregated before searching.

A large index is searched in waves of files (see ``build_wave_predicates``), with the hits from
earlier waves setting the score threshold for the next. The number of candidate hits merged per
query therefore grows only logarithmically with corpus size.
"""

import math
from collections.abc import Iterator
from functools import partial
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemesh.llm.postings import (
    SEGMENT_SCHEMA,
    SegmentReader,
    TopKCollector,
    build_index_segment,
)
from tastemesh.llm.staging import materialize_to_parquet
from tastemesh.llm.words import split_batches, counts_to_offsets
from tastemesh.operators.keyed import stack
from tastemesh.operators.tiles import uniform_hash_sql
from tastemesh.operators.waves import build_wave_predicates
from tastemesh.sources.tables import arrow_schema

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
DEFAULT_TOP_K = 10
SEGMENT_BYTES = 8 << 20
QUERY_BLOCK_BYTES = 2 << 20

# BM25 parameters: term frequency saturation (k1) in tenths, length normalisation (b) in per cent.
K1_TENTHS = 8
B_PERCENT = 75

_MAX_BROADCAST_BLOCKS = 8
_SEGMENTS_PER_FILE = 8
_SEGMENTS_PER_LANE = 16
_TERM_OVERHEAD_BYTES = 24
_HIT_SCHEMA = "item_id long, doc_id long, score long"


class _CorpusStats(NamedTuple):
    """Corpus-wide statistics and BM25 parameters needed to score a term in a document."""

    n_documents: int
    n_terms: int
    k1_tenths: int
    b_percent: int

    def dampers(self, doc_lengths: list[int]) -> np.ndarray:
        # Use Python integers, since the product can overflow 64 bits.
        relative_lengths = [
            self.b_percent * n * self.n_documents // self.n_terms for n in doc_lengths
        ]
        return self.k1_tenths * (
            100 - self.b_percent + np.array(relative_lengths, np.int64)
        )


class LexicalIndex:
    """A materialized full-text inverted index, reusable across searches.

    Every row is indexed as a document, including duplicates and rows with a null id. A null text
    has no terms, and a document without terms never matches. A very long text gets its own segment.

    Attributes:
        n_documents: number of documents with at least one term.
        n_terms: total number of term occurrences in those documents.
    """

    def __init__(self, documents: DataFrame, segment_bytes: int = SEGMENT_BYTES):
        schema = arrow_schema(SEGMENT_SCHEMA)

        def build_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in split_batches(batches, segment_bytes):
                yield pa.record_batch(build_index_segment(block), schema=schema)

        texts = documents.selectExpr(
            "bigint(doc_id) AS doc_id", "make_valid_utf8(text) AS text"
        )
        segments = texts.mapInArrow(build_segments, SEGMENT_SCHEMA).filter(
            "n_terms > 0"
        )
        segments = segments.withColumn("number", F.monotonically_increasing_id())
        # Segments in a file share one `draw` value, so a wave's scan can skip all other files.
        segments = segments.withColumn(
            "draw", F.expr(uniform_hash_sql(f"number div {_SEGMENTS_PER_FILE}"))
        )
        self._segments = materialize_to_parquet(
            segments, "lexical-index", _SEGMENTS_PER_FILE
        )
        self._n_segments, self.n_documents, self.n_terms = self._segments.selectExpr(
            "count(*)", "coalesce(sum(n_documents), 0)", "coalesce(sum(n_terms), 0)"
        ).first()

    def search(
        self,
        queries: DataFrame,
        k: int = DEFAULT_TOP_K,
        k1_tenths: int = K1_TENTHS,
        b_percent: int = B_PERCENT,
    ) -> DataFrame:
        """Return the top ``k`` hits (item_id, rank, doc_id, score) for each (item_id, text) query.

        A term found in df of N documents has IDF weight ``floor(1000 * ln((2N + 2) / (2df + 1)))``.
        A document with n of the corpus's L terms has length norm ``m = 100 - b + b * n * N div L``.
        Each query term, repeats included, adds its weight times
        ``10^9 * tf div (1000 * tf + k1 * m)``.

        Only positive scores are returned. Ties are broken by ascending id, nulls last. Rows with
        the same ``item_id``, including null, form one query, whose texts are deduplicated. Scores
        fit in 64 bits for queries of up to 300,000 terms.
        """
        if k < 1 or k1_tenths < 0 or not 0 <= b_percent <= 100:
            raise ValueError(
                "k must be positive, k1 not negative, and b from 0 to 100 per cent"
            )
        scoring = _CorpusStats(self.n_documents, self.n_terms, k1_tenths, b_percent)
        search_partition = partial(
            _search_tiles, scoring=scoring, k=k, schema=arrow_schema(_HIT_SCHEMA)
        )
        terms = materialize_to_parquet(self._weighted_terms(queries), "query-terms")
        query_bytes = terms.agg(
            F.sum(F.octet_length("term") + _TERM_OVERHEAD_BYTES)
        ).first()[0]
        n_blocks = math.ceil((query_bytes or 1) / QUERY_BLOCK_BYTES)
        order = F.desc("score"), F.asc_nulls_last("doc_id")
        rank = (
            F.row_number()
            .over(Window.partitionBy("item_id").orderBy(*order))
            .alias("rank")
        )

        def update_top_hits(top_hits: DataFrame, wave: str) -> DataFrame:
            wave_queries = _with_score_thresholds(
                terms, top_hits.filter(F.col("rank") == k)
            )
            hits = stack(
                [
                    self._tiles(wave_queries, n_blocks, wave).mapInArrow(
                        search_partition, _HIT_SCHEMA
                    ),
                    top_hits,
                ]
            )
            return hits.select("item_id", rank, "doc_id", "score").filter(
                F.col("rank") <= k
            )

        top_hits = queries.sparkSession.createDataFrame(
            [], f"{_HIT_SCHEMA}, rank int"
        ).limit(0)
        *earlier_waves, last_wave = build_wave_predicates(
            "draw", self._n_segments / _SEGMENTS_PER_FILE
        )
        for wave in earlier_waves:
            top_hits = materialize_to_parquet(
                update_top_hits(top_hits, wave), "best-hits"
            )
        return update_top_hits(top_hits, last_wave)

    def _weighted_terms(self, queries: DataFrame) -> DataFrame:
        """Return (item_id, term, weight) for query terms whose count times IDF is positive."""
        text = F.translate(F.make_valid_utf8("text"), ascii_uppercase, ascii_lowercase)
        term = F.explode(F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0)).alias(
            "term"
        )
        distinct_queries = queries.select(
            F.col("item_id").cast("long"), "text"
        ).distinct()
        query_terms = (
            distinct_queries.select("item_id", term).groupBy("item_id", "term").count()
        )
        index_terms = self._segments.selectExpr(
            "inline(arrays_zip(terms, dfs)) AS (term, df)"
        )
        doc_freqs = (
            index_terms.join(query_terms, "term", "semi")
            .groupBy("term")
            .agg(F.sum("df").alias("df"))
        )
        idf_sql = f"floor(1000 * ln({2 * self.n_documents + 2}D / (2 * df + 1)))"
        weighted_terms = query_terms.join(doc_freqs, "term").selectExpr(
            "item_id", "term", f"count * {idf_sql} weight"
        )
        return weighted_terms.filter("weight > 0")

    def _tiles(self, queries: DataFrame, n_blocks: int, wave: str) -> DataFrame:
        """Pair each segment in a wave with every block of ``queries``, exactly once.

        A small number of blocks is broadcast. Otherwise a sort-merge join is used, with each block
        replicated to every *lane* (a hash bucket of segments).
        """
        use_broadcast = n_blocks <= _MAX_BROADCAST_BLOCKS
        n_lanes = (
            1 if use_broadcast else math.ceil(self._n_segments / _SEGMENTS_PER_LANE)
        )
        query_blocks = (
            queries.groupBy(
                F.expr(f"int(pmod(xxhash64(item_id), {n_blocks})) AS block")
            )
            .agg(
                F.collect_list(F.struct("item_id", "terms", "last_hit")).alias(
                    "queries"
                )
            )
            .selectExpr("*", f"explode(sequence(0, {n_lanes - 1})) AS lane")
        )
        segments = self._segments.filter(wave).selectExpr(
            "*",
            f"int(pmod(xxhash64(number), {n_lanes})) AS lane",
            f"explode(sequence(0, {n_blocks - 1})) AS block",
        )
        return segments.join(
            query_blocks.hint("broadcast" if use_broadcast else "merge"),
            ["block", "lane"],
        )


def _with_score_thresholds(terms: DataFrame, last_hits: DataFrame) -> DataFrame:
    """Return (item_id, terms, last_hit) per query, with its kth hit, if any, as the threshold."""
    terms = terms.selectExpr("item_id", "struct(term, weight) AS term")
    last_hits = last_hits.selectExpr("item_id", "struct(score, doc_id) AS last_hit")
    aggregations = F.collect_list("term").alias("terms"), F.max("last_hit").alias(
        "last_hit"
    )
    return stack([terms, last_hits]).groupBy("item_id").agg(*aggregations)


def _search_tiles(
    batches: Iterator[pa.RecordBatch], scoring: _CorpusStats, k: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Search a partition's tiles, carrying each query's score threshold across segments."""
    collectors = {}
    for tile in (row for batch in batches for row in batch.to_struct_array()):
        item_ids, term_lists, last_hits = tile["queries"].values.flatten()
        terms, weights = term_lists.flatten().flatten()
        terms, split_offsets = (
            terms.dictionary_encode(),
            counts_to_offsets(term_lists.value_lengths().to_numpy())[1:-1],
        )
        segment = SegmentReader(
            tile, terms.dictionary, scoring.dampers(tile["lengths"].as_py())
        )
        query_arrays = (
            np.split(values.to_numpy(), split_offsets)
            for values in (terms.indices, weights)
        )
        for item_id, last_hit, *query in zip(
            item_ids.to_pylist(), last_hits, *query_arrays, strict=True
        ):
            if item_id not in collectors:
                collectors[item_id] = TopKCollector(k, **(last_hit.as_py() or {}))
            segment.search(*query, collectors[item_id])
    hits = [
        (item_id, *hit)
        for item_id, collector in collectors.items()
        for hit in collector.entries()
    ]
    if hits:
        yield pa.record_batch(list(zip(*hits, strict=True)), schema=schema)
