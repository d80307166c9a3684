"""Score texts with a trigram language model trained on every token of a corpus.

The model grows with the corpus, so it is never broadcast. It is stored in the shared folder as trie
shards of bounded size. Tokens are shuffled to their shard, and the resulting partial sums are
aggregated per text.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.llm.ngram_trie import (
    BOUNDARY_TOKEN,
    QUANTISATION_SCALE,
    ShardCounts,
    TrieShard,
    Unigrams,
)
from tastemesh.llm.packets import (
    Batches,
    group_by_bucket,
    repartition_by_bucket,
    iter_batch_rows,
    pack,
    route_packets,
    to_record_batch,
    shuffle_to_tasks,
    unpack,
    compute_fan_out,
)
from tastemesh.llm.staging import lent_settings, materialize_to_parquet
from tastemesh.llm.words import (
    Words,
    split_batches,
    hashes,
    run_starts,
    run_sums,
    scrambled,
)
from tastemesh.sources.workspace import passing_folder, new_scratch_path

MAX_COMMON_WORDS = 1 << 19
TOKENS_PER_SHARD = 800_000

# Unigram score terms are summed as fixed-point integers, so the result is independent of order.
_FIXED_POINT_SCALE = 2.0**32
_BUNDLE_COLUMNS = 400_000
_SORT_KEY_BITS = 21
_SHARDS_PER_BUILDER = 4

# Approximate limits per collector task: texts aggregated, and shards' worth of partial sums.
_COLLECTOR_TEXTS = 200_000
_SHARDS_PER_COLLECTOR = 8
_TEXT_GROUP_SIZE = 256

_PACKET_SCHEMA = pa.schema({"bucket": "int32", "packet": "binary"})
_TOKEN_SCHEMA = pa.schema(
    {"bucket": "int32", "is_header": "bool", "salt": "int64", "packet": "binary"}
)
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
)


@dataclass(frozen=True)
class TrigramModel:
    """A sharded trigram language model, as described in ``ngram_trie``.

    A text's tokens are its ASCII-lowercased words, followed by an end-of-text token. Words are
    identified by 62-bit hashes. A null text is treated as empty, so it has one token. A very long
    text is tokenised by a single task, in time and memory proportional to its length, and its
    lookups are distributed across all shards.
    """

    unigrams: Broadcast
    folder: str
    n_shards: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        max_common_words: int = MAX_COMMON_WORDS,
        shard_tokens: int = TOKENS_PER_SHARD,
    ) -> "TrigramModel":
        """Train on the full ``text`` of every row, including duplicates, without pruning.

        A model trained on an empty corpus assigns probability 1 to every text.

        Args:
            max_common_words: maximum number of words to broadcast. The remaining words are counted
                exactly in the shards, so this setting does not affect scores.
            shard_tokens: target number of training tokens per shard.
        """
        spark = documents.sparkSession
        texts = documents.select("text")
        with lent_settings(spark):
            unigram_stats = _add_hot_bigrams(
                texts, _count_words(texts, max_common_words), shard_tokens / 2
            )
        unigrams = spark.sparkContext.broadcast(tuple(unigram_stats))
        n_shards = max(1, math.ceil(unigram_stats.n_tokens / shard_tokens))
        model = cls(unigrams, new_scratch_path(spark, "trigram-model"), n_shards)
        with passing_folder(spark, "trigram-drafts") as drafts_folder:
            _TrainingStages(model, drafts_folder, shard_tokens).run(texts)
        return model

    @property
    def train_tokens(self) -> int:
        return Unigrams(*self.unigrams.value).n_tokens

    def score(self, documents: DataFrame) -> DataFrame:
        """Return (doc_id, n_tokens, n_known, unigram_score, score) for each input row.

        Rows with null or duplicate ids are scored too. ``score`` is the log10 probability of the
        whole text. ``unigram_score`` is a baseline: the same quantity under a unigram model with
        add-one smoothing. ``n_known`` is the number of tokens seen in training.
        """
        # Sort for determinism: a retried task must split its rows into the same blocks.
        texts = documents.select(F.col("doc_id").cast("long"), "text")
        texts = texts.sortWithinPartitions("doc_id", "text")
        spark = documents.sparkSession
        n_tasks = max(
            self.n_shards, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        n_collectors = max(
            n_tasks / _SHARDS_PER_COLLECTOR, documents.count() / _COLLECTOR_TEXTS
        )
        stages = _ScoringStages(
            self, compute_fan_out(self.n_shards), math.ceil(n_collectors)
        )
        tokens = route_packets(
            texts,
            self.n_shards,
            stages.send_tokens,
            stages.resend_tokens,
            _TOKEN_SCHEMA,
        )
        tokens = shuffle_to_tasks(
            tokens, F.expr("bucket + bigint(hash(salt))"), n_tasks
        )
        tokens = tokens.sortWithinPartitions("bucket", "is_header")
        sums = route_packets(
            tokens,
            stages.n_collectors,
            stages.send_sums,
            stages.resend_sums,
            _PACKET_SCHEMA,
        )
        return repartition_by_bucket(sums, stages.n_collectors).mapInArrow(
            stages.add_up, _SCORE_SCHEMA
        )

    def open_shard(self, shard: int) -> TrieShard:
        return TrieShard(_shard_uri(self.folder, shard), Unigrams(*self.unigrams.value))


def _shard_uri(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard}.arrow"


def _count_words(texts: DataFrame, max_common_words: int) -> Unigrams:
    """Count word occurrences and return unigram statistics for the common words.

    The frequency cutoff is the lowest count, at least 2, that keeps at most ``max_common_words``
    words. It is chosen from a histogram that is safe to collect: N tokens have fewer than
    sqrt(2 N) distinct counts.
    """

    def count_words_per_block(batches: Batches) -> Batches:
        for block in split_batches(batches):
            words = Words.of(pc.ascii_lower(block["text"]))
            counts = np.bincount(words.codes, minlength=len(words.vocabulary))
            yield pa.record_batch(
                {"word": hashes(words.vocabulary).view(np.int64), "n": counts}
            )

    counts = texts.mapInArrow(count_words_per_block, "word long, n long")
    counts = materialize_to_parquet(
        counts.groupBy("word").agg(F.sum("n").alias("n")), "word-counts"
    )
    histogram = counts.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    frequencies = histogram["n"].to_numpy()
    n_words = histogram["count"].to_numpy()
    is_rare = (np.cumsum(n_words) > max_common_words) | (frequencies < 2)
    common_words = counts.filter(
        F.col("n") > int(frequencies[is_rare].max(initial=0))
    ).toArrow()
    common_words = common_words.sort_by([("n", "descending"), ("word", "ascending")])
    hash_order = np.argsort(common_words["word"].to_numpy())
    n_texts = texts.count()
    return Unigrams(
        hashes=common_words["word"].to_numpy()[hash_order],
        numbers=(hash_order + 1).astype(np.int32),
        counts=np.concatenate([[n_texts], common_words["n"].to_numpy()]),
        n_tokens=int(frequencies @ n_words) + n_texts,
        n_distinct=int(n_words.sum()) + (n_texts > 0),
    )


def _add_hot_bigrams(
    texts: DataFrame, unigram_stats: Unigrams, threshold: float
) -> Unigrams:
    """Add the bigrams that occur more than ``threshold`` times to ``unigram_stats``.

    N tokens have fewer than N / threshold such bigrams. Only bigrams whose words both exceed the
    threshold need to be counted.
    """
    frequent_mask = np.append(unigram_stats.counts > threshold, False)
    if not frequent_mask.any():
        return unigram_stats
    broadcast = texts.sparkSession.sparkContext.broadcast(
        (frequent_mask, *unigram_stats)
    )

    def count_bigrams_per_block(batches: Batches) -> Batches:
        is_frequent = broadcast.value[0]
        unigrams = Unigrams(*broadcast.value[1:])
        for block in split_batches(batches):
            bigrams = _grams(block["text"], unigrams)[0][:2]
            bigrams = bigrams[:, is_frequent.take(bigrams, mode="clip").all(axis=0)]
            keys, counts = np.unique(unigrams.pair_key(*bigrams), return_counts=True)
            yield pa.record_batch({"pair": keys, "n": counts})

    counts = texts.mapInArrow(count_bigrams_per_block, "pair long, n long")
    hot_bigrams = (
        counts.groupBy("pair").agg(F.sum("n").alias("n")).filter(F.col("n") > threshold)
    )
    hot_bigrams = hot_bigrams.toArrow().sort_by("pair")
    return unigram_stats._replace(
        hot_pairs=hot_bigrams["pair"].to_numpy(), hot_counts=hot_bigrams["n"].to_numpy()
    )


def _grams(texts: pa.Array, unigrams: Unigrams) -> tuple[np.ndarray, np.ndarray]:
    """Return a trigram matrix and the number of tokens in each text.

    The matrix has rows v, w and u, with one column per trigram (u, v, w) ending in token w.
    """
    words = Words.of(pc.ascii_lower(texts))
    w = np.insert(
        unigrams.number(words.vocabulary)[words.codes],
        np.cumsum(words.counts),
        BOUNDARY_TOKEN,
    )
    v = np.roll(w, 1)
    return (
        np.stack([v, w, np.where(v == BOUNDARY_TOKEN, BOUNDARY_TOKEN, np.roll(v, 1))]),
        words.counts + 1,
    )


def _combine_counts(grams: np.ndarray) -> np.ndarray:
    """Merge duplicate trigrams, summing their counts (the fourth row).

    Sort key collisions may leave a few duplicates unmerged, which is harmless.
    """
    sort_key = np.zeros(grams.shape[1], np.int64)
    for word_ids in grams[:3]:
        sort_key = sort_key << _SORT_KEY_BITS | word_ids & ((1 << _SORT_KEY_BITS) - 1)
    grams = grams.take(np.argsort(sort_key), axis=1)
    starts = run_starts(*grams[:3])
    return np.vstack(
        [grams[:3].take(starts, axis=1), np.add.reduceat(grams[3], starts)]
    )


def _partition_into_packets(
    columns: np.ndarray, buckets: np.ndarray, span: int
) -> pa.RecordBatch:
    """Partition a matrix's columns into one packet per range of ``span`` buckets."""
    groups = group_by_bucket(buckets, span)
    return to_record_batch(
        ((bucket, pack(*columns.take(indices, axis=1))) for bucket, indices in groups),
        _PACKET_SCHEMA,
    )


def _iter_packet_matrices(rows: Iterable[tuple]) -> Iterator[np.ndarray]:
    """Unpack each row's last field and yield the packets concatenated into bounded matrices."""
    buffer, n_buffered = [], 0
    for packet in filter(None, (row[-1] for row in rows)):
        buffer.append(unpack(packet))
        n_buffered += buffer[-1].shape[1]
        if n_buffered >= _BUNDLE_COLUMNS:
            matrix = np.hstack(buffer)
            buffer = []
            n_buffered = 0
            yield matrix
    if buffer:
        yield np.hstack(buffer)


@dataclass(frozen=True)
class _TrainingStages:
    """Executor-side stages that build the shards, listed in execution order.

    Trigrams are shuffled as matrices with rows (v, w, u, count) and written to a draft of each
    shard. The counts of a draft's rare words are then requested from those words' home shards.
    Requests have rows (home shard, requesting shard, word index in the requesting shard, word),
    and responses have rows (requesting shard, word index, count).
    """

    model: TrigramModel
    drafts: str
    shard_tokens: int

    @property
    def _unigrams(self) -> Unigrams:
        return Unigrams(*self.model.unigrams.value)

    def run(self, texts: DataFrame) -> None:
        n_shards = self.model.n_shards
        # An empty packet per shard ensures that it is written even if it receives no data.
        placeholders = texts.sparkSession.range(n_shards).selectExpr(
            "int(id) AS bucket", "X'' AS packet"
        )

        def route_to_shards(rows: DataFrame, send, resend) -> DataFrame:
            packets = route_packets(rows, n_shards, send, resend, _PACKET_SCHEMA).union(
                placeholders
            )
            return repartition_by_bucket(packets, n_shards, _SHARDS_PER_BUILDER)

        grams = route_to_shards(texts, self.send_grams, self.resend_grams)
        shards = materialize_to_parquet(
            grams.mapInArrow(self.draft, "shard int"), "drafted-shards"
        )
        responses = route_to_shards(
            route_to_shards(shards, self.ask, self.resend), self.answer, self.resend
        )
        materialize_to_parquet(
            responses.mapInArrow(self.finish, "shard int"), "finished-shards"
        )

    def send_grams(self, span: int, batches: Batches) -> Batches:
        for block in split_batches(batches):
            grams, _ = _grams(block["text"], self._unigrams)
            yield self._to_shards(
                np.vstack([grams, np.ones(grams.shape[1], np.int64)]), span
            )

    def resend_grams(self, span: int, batches: Batches) -> Batches:
        return (
            self._to_shards(grams, span)
            for grams in _iter_packet_matrices(iter_batch_rows(batches))
        )

    def draft(self, batches: Batches) -> Batches:
        for shard, rows in groupby(iter_batch_rows(batches), lambda row: row[0]):
            grams, n_combined = np.zeros((4, 0), np.int64), 0
            for matrix in _iter_packet_matrices(rows):
                grams = np.hstack([grams, matrix])
                # Frequent trigrams arrive from every block; combine periodically to bound memory.
                if grams.shape[1] > n_combined + self.shard_tokens:
                    grams = _combine_counts(grams)
                    n_combined = grams.shape[1]
            ShardCounts.write(_shard_uri(self.drafts, shard), grams, self._unigrams)
            yield pa.record_batch({"shard": pa.array([shard], pa.int32())})

    def ask(self, span: int, batches: Batches) -> Batches:
        for (shard,) in iter_batch_rows(batches):
            words = ShardCounts(_shard_uri(self.drafts, shard)).rare_words
            boundary_tokens = np.full_like(words, BOUNDARY_TOKEN)
            home_shards = self._unigrams.shard_of(
                words, boundary_tokens, boundary_tokens, self.model.n_shards
            )
            requests = np.stack(
                [home_shards, np.full_like(words, shard), np.arange(len(words)), words]
            )
            yield _partition_into_packets(requests, home_shards, span)

    def answer(self, span: int, batches: Batches) -> Batches:
        for home_shard, rows in groupby(iter_batch_rows(batches), lambda row: row[0]):
            draft = ShardCounts(_shard_uri(self.drafts, home_shard))
            for _, shards, indices, words in _iter_packet_matrices(rows):
                yield _partition_into_packets(
                    np.stack([shards, indices, draft.home_counts(words)]), shards, span
                )

    def resend(self, span: int, batches: Batches) -> Batches:
        return (
            _partition_into_packets(columns, columns[0], span)
            for columns in _iter_packet_matrices(iter_batch_rows(batches))
        )

    def finish(self, batches: Batches) -> Batches:
        for shard, rows in groupby(iter_batch_rows(batches), lambda row: row[0]):
            draft = ShardCounts(_shard_uri(self.drafts, shard))
            rare_counts = np.zeros(len(draft.rare_words), np.int64)
            for _, indices, counts in _iter_packet_matrices(rows):
                rare_counts[indices] = counts
            draft.finish(
                _shard_uri(self.model.folder, shard), rare_counts, self._unigrams
            )
            yield pa.record_batch({"shard": pa.array([shard], pa.int32())})

    def _to_shards(self, grams: np.ndarray, span: int) -> pa.RecordBatch:
        grams = _combine_counts(grams)
        return _partition_into_packets(
            grams, self._unigrams.shard_of(*grams[:3], self.model.n_shards), span
        )


def _unigram_log_counts(counts: np.ndarray) -> np.ndarray:
    return np.rint(_FIXED_POINT_SCALE * np.log10(counts + 1)).astype(np.int64)


@dataclass(frozen=True)
class _ScoringStages:
    """Executor-side stages that score texts, listed in execution order.

    A text's key is its partition id and its row index in that partition. Tokens are shuffled as
    matrices with rows v, w, u and the key. Partial sums consist of the key, three rows that the
    shards contribute to (known tokens, unigram terms and log probability), and three rows set only
    by the text's header (token count, document id and a null-id flag).
    """

    model: TrigramModel
    ways: int
    n_collectors: int

    @property
    def _unigrams(self) -> Unigrams:
        return Unigrams(*self.model.unigrams.value)

    def send_tokens(self, span: int, batches: Batches) -> Batches:
        """Yield each block's token packets, and a header with the sums that need no lookup."""
        unigrams = self._unigrams
        partition_id = TaskContext.get().partitionId()
        common_terms = np.append(_unigram_log_counts(unigrams.counts), 0)
        n_texts = 0
        for block_id, rows in enumerate(split_batches(batches), partition_id << 32):
            grams, n_tokens = _grams(rows["text"], unigrams)
            text_keys = np.stack(
                [np.full(len(rows), partition_id), n_texts + np.arange(len(rows))]
            )
            n_texts += len(rows)
            terms = common_terms[np.minimum(grams[1], unigrams.n_common)]
            sums = (
                run_sums(terms > 0, n_tokens),
                run_sums(terms, n_tokens),
                np.zeros_like(n_tokens),
            )
            id_fields = rows["doc_id"].fill_null(0), rows["doc_id"].is_null().cast(
                pa.int8()
            )
            header_bucket = partition_id * span % self.model.n_shards // span * span
            yield to_record_batch(
                [
                    (
                        header_bucket,
                        True,
                        block_id,
                        pack(*text_keys, *sums, n_tokens, *id_fields),
                    )
                ],
                _TOKEN_SCHEMA,
            )
            grams = np.vstack([grams, np.repeat(text_keys, n_tokens, axis=1)])
            yield self._salted(grams, span, block_id)

    def resend_tokens(self, span: int, batches: Batches) -> Batches:
        """Repartition token packets for the next shuffle, passing headers through unchanged."""
        block_ids = count(TaskContext.get().partitionId() << 32)
        for (_, is_header), rows in groupby(
            iter_batch_rows(batches), lambda row: row[:2]
        ):
            if is_header:
                yield from (to_record_batch([row], _TOKEN_SCHEMA) for row in rows)
            else:
                yield from (
                    self._salted(tokens, span, next(block_ids))
                    for tokens in _iter_packet_matrices(rows)
                )

    def send_sums(self, span: int, batches: Batches) -> Batches:
        """Look up tokens in their shards and emit partial sums. Headers already contain sums."""
        for (shard, is_header), rows in groupby(
            iter_batch_rows(batches), lambda row: row[:2]
        ):
            matrices = _iter_packet_matrices(rows)
            if not is_header:
                matrices = map(
                    partial(_lookup_token_scores, self.model.open_shard(shard)),
                    matrices,
                )
            yield from (self._to_collectors(sums, span) for sums in matrices)

    def resend_sums(self, span: int, batches: Batches) -> Batches:
        return (
            self._to_collectors(sums, span)
            for sums in _iter_packet_matrices(iter_batch_rows(batches))
        )

    def add_up(self, batches: Batches) -> Batches:
        """Aggregate the partial sums into one result row per text."""
        log_total = math.log10(self._unigrams.n_tokens + self._unigrams.n_distinct + 1)
        for _, rows in groupby(iter_batch_rows(batches), lambda row: row[0]):
            totals = []
            for sums in _iter_packet_matrices(rows):
                totals = [_sum_by_text(np.hstack([*totals, sums]))]
            n_known, terms, log_probs, n_tokens, doc_ids, null_id_flags = totals[0][2:]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, mask=null_id_flags > 0),
                    "n_tokens": n_tokens,
                    "n_known": n_known,
                    "unigram_score": terms / _FIXED_POINT_SCALE - n_tokens * log_total,
                    # Clamp at 0, since rounding could push a probability near 1 just above it.
                    "score": np.minimum(log_probs, 0) / QUANTISATION_SCALE,
                }
            )

    def _salted(self, tokens: np.ndarray, span: int, block_id: int) -> pa.RecordBatch:
        """Partition a block of tokens into packets, salted to mitigate skew.

        Any task can open any shard, so a packet inflated by a frequent phrase is salted with its
        block id. Other packets are salted by input partition, which keeps scoring parallel when
        there are many texts but few shards.
        """
        n_shards = self.model.n_shards
        skew_threshold = 2 * tokens.shape[1] / self.ways + 8
        default_salt = TaskContext.get().partitionId() // n_shards
        packets = (
            (
                bucket,
                False,
                block_id if len(indices) > skew_threshold else default_salt,
                pack(*tokens.take(indices, axis=1)),
            )
            for bucket, indices in group_by_bucket(
                self._unigrams.shard_of(*tokens[:3], n_shards), span
            )
        )
        return to_record_batch(packets, _TOKEN_SCHEMA)

    def _to_collectors(self, sums: np.ndarray, span: int) -> pa.RecordBatch:
        """Hash-partition sums by collector, grouping adjacent texts so their keys compress well."""
        group_hashes = scrambled(sums[0], sums[1] // _TEXT_GROUP_SIZE)
        return _partition_into_packets(
            sums, (group_hashes % np.uint64(self.n_collectors)).astype(np.int64), span
        )


def _lookup_token_scores(trie: TrieShard, tokens: np.ndarray) -> np.ndarray:
    log_probs, rare_counts = trie.look_up(*tokens[:3])
    # Each word is the context of exactly one token, so rare words are counted at that token.
    terms = np.stack([rare_counts > 0, _unigram_log_counts(rare_counts), log_probs])
    starts = run_starts(*tokens[3:])
    sums = np.add.reduceat(terms, starts, axis=1)
    return np.vstack([tokens[3:].take(starts, axis=1), sums, np.zeros_like(sums)])


def _sum_by_text(sums: np.ndarray) -> np.ndarray:
    sums = sums.take(np.argsort(sums[0] << 32 | sums[1]), axis=1)
    starts = run_starts(*sums[:2])
    return np.vstack(
        [sums[:2].take(starts, axis=1), np.add.reduceat(sums[2:], starts, axis=1)]
    )
