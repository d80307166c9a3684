"""Per-tile kernels that count co-rated movies and align the ratings of eligible user pairs.

A tile holds the rating histories of a block's members, followed by those of their partners. Each
member is compared with the partners and with later members (the upper triangle), so each pair is
visited once. When many pairs are eligible, as in a dense cluster of users, three matrix products
compute their sums faster than aligning the ratings.
"""

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

from tastemesh.functions import arrays

# Use matrix products only if at least this fraction of their cells are eligible pairs.
DENSITY_THRESHOLD = 1 / 8

# Aligning one rating costs about as much as computing this many terms of all three products.
_TERMS_PER_RATING = 128
_MAX_DENSE_CELLS = 1 << 22
_MIN_RANKING_KEY = 1 - 2**31

_EligibleEntries = tuple[int, np.ndarray, np.ndarray]


class _Tile:
    """Rating histories, restricted to the movies rated by at least one member."""

    def __init__(
        self, members: pa.RecordBatch, partners: pa.RecordBatch, min_overlap: int
    ):
        self._n_members = len(members)
        self._min_overlap = min_overlap
        self._first_copy = members["first_copy"].true_count > 0
        self.rows = pa.concat_batches([members.select(partners.schema.names), partners])
        self.user_ids = self.rows["user_id"].to_numpy()
        row, movie = arrays.flatten(self.rows, "movie_ids")
        self.movie_ids = np.unique(movie[row < len(members)])
        column, self._kept = arrays.search_sorted(self.movie_ids, movie)
        self._row, self._column = row[self._kept], column[self._kept]
        self._starts = self._row.searchsorted(np.arange(len(self.rows) + 1))

    def eligible(self) -> Iterator[_EligibleEntries]:
        """Yield (member, others, overlaps) for pairs that reach ``min_overlap``, using bitsets."""
        word, bit = np.divmod(self._column.astype(np.uint64), 64)
        bitsets = np.zeros((len(self.movie_ids) // 64 + 1, len(self.rows)), np.uint64)
        np.bitwise_or.at(bitsets, (word, self._row), np.uint64(1) << bit)
        for member in range(self._n_members):
            start = member + 1 if self._first_copy else self._n_members
            words = np.flatnonzero(bitsets[:, member])
            intersection = bitsets[words, start:] & bitsets[words, member, None]
            overlaps = np.bitwise_count(intersection).sum(axis=0, dtype=np.int64)
            eligible_idx = np.flatnonzero(overlaps >= self._min_overlap)
            if len(eligible_idx):
                yield member, start + eligible_idx, overlaps[eligible_idx]

    def aligned(self, eligible: Iterable[_EligibleEntries]) -> Iterator[tuple]:
        """Extend each entry with the column and both ratings of every co-rated movie, by pair."""
        ratings = self._ratings
        lengths = np.diff(self._starts)
        entry_by_column = np.full(len(self.movie_ids), -1)
        for member, others, overlaps in eligible:
            member_entries = np.arange(*self._starts[member : member + 2])
            entry_by_column[self._column[member_entries]] = member_entries
            idx_b = arrays.concat_ranges(self._starts[others], lengths[others])
            idx_a = entry_by_column[self._column[idx_b]]
            # Stale lookup values from earlier members are all below this member's first entry.
            is_shared = idx_a >= member_entries[0]
            idx_a, idx_b = idx_a[is_shared], idx_b[is_shared]
            yield member, others, overlaps, self._column[idx_a], ratings[
                idx_a
            ], ratings[idx_b]

    def cosines(self) -> list[np.ndarray]:
        """Return both row indices, the cosine similarity and the overlap of each eligible pair."""
        if not (eligible := list(self.eligible())):
            return [np.zeros(0, dtype) for dtype in (int, int, float, int)]
        members, others, overlaps = zip(*eligible, strict=True)
        pair_rows = np.repeat(members, list(map(len, others))), np.concatenate(others)
        ab, aa, bb = self._dense_sums(*pair_rows) or self._aligned_sums(eligible)
        return [
            *pair_rows,
            arrays.divide(ab, np.sqrt(aa) * np.sqrt(bb)),
            np.concatenate(overlaps),
        ]

    @cached_property
    def _ratings(self) -> np.ndarray:
        return self.rows["rating_values"].flatten().to_numpy()[self._kept]

    def _aligned_sums(self, eligible: Iterable[_EligibleEntries]) -> list[np.ndarray]:
        """Return each pair's dot product and both sums of squares over its co-rated movies."""
        sums = []
        for _, _, overlaps, _, a, b in self.aligned(eligible):
            starts = np.cumsum(overlaps) - overlaps
            sums.append(
                [np.add.reduceat(terms, starts) for terms in (a * b, a * a, b * b)]
            )
        return [np.concatenate(column) for column in zip(*sums, strict=True)]

    def _dense_sums(self, *pair_rows: np.ndarray) -> list[np.ndarray] | None:
        """Compute the same sums as ``_aligned_sums`` with dense matrix products.

        Returns None if the products would be slower, be too large or overflow.
        """
        row_masks = [
            np.bincount(rows, minlength=len(self.rows)) > 0 for rows in pair_rows
        ]
        col_mask = np.bincount(self._column, minlength=len(self.movie_ids)) > 1
        n_members, n_others, n_movies = (
            int(mask.sum()) for mask in (*row_masks, col_mask)
        )
        n_cells = n_members * n_others
        n_aligned = np.diff(self._starts)[pair_rows[1]].sum()
        if (
            len(pair_rows[0]) < DENSITY_THRESHOLD * n_cells
            or n_cells * n_movies > _TERMS_PER_RATING * n_aligned
            or (n_members + n_others) * n_movies > _MAX_DENSE_CELLS
            or abs(self._ratings).max() >= np.finfo(float).max ** 0.5
        ):
            return None
        a, b = (self._matrix(mask, col_mask, self._ratings) for mask in row_masks)
        in_a, in_b = (
            self._matrix(mask, col_mask, np.ones(len(self._row))) for mask in row_masks
        )
        cells = tuple(
            mask.cumsum()[rows] - 1
            for mask, rows in zip(row_masks, pair_rows, strict=True)
        )
        return [
            (left @ right.T)[cells]
            for left, right in ((a, b), (a * a, in_b), (in_a, b * b))
        ]

    def _matrix(
        self, row_mask: np.ndarray, col_mask: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Scatter one value per rating into a zero matrix of the selected rows and columns."""
        matrix = np.zeros((row_mask.sum(), col_mask.sum()))
        selected = row_mask[self._row] & col_mask[self._column]
        cells = (
            row_mask.cumsum()[self._row[selected]] - 1,
            col_mask.cumsum()[self._column[selected]] - 1,
        )
        matrix[cells] = values[selected]
        return matrix


def count_overlaps(members, partners, min_overlap: int):
    """Yield a tile's overlap histogram as (n_shared, n_pairs). Rating values are not required."""
    if chunks := [
        overlaps for _, _, overlaps in _Tile(members, partners, min_overlap).eligible()
    ]:
        yield np.unique(np.concatenate(chunks), return_counts=True)


def align_ratings(members, partners, min_overlap: int):
    """Yield (user_a, user_b, movie_id, rating_a, rating_b) for a tile; user_a is the member."""
    tile = _Tile(members, partners, min_overlap)
    for member, others, overlaps, column, a, b in tile.aligned(tile.eligible()):
        pair_ids = np.full(len(a), tile.user_ids[member]), tile.user_ids[others].repeat(
            overlaps
        )
        yield *pair_ids, tile.movie_ids[column], a, b


def score_pairs(members, partners, min_overlap: int):
    """Yield (user_a, user_b, similarity, n_shared) for a tile; user_a is the lower id."""
    tile = _Tile(members, partners, min_overlap)
    member, other, *metrics = tile.cosines()
    pair_ids = tile.user_ids[member], tile.user_ids[other]
    yield np.minimum(*pair_ids), np.maximum(*pair_ids), *metrics


def offer_neighbours(members, partners, min_overlap: int, k: int):
    """Yield each user's top ``k`` candidate neighbours in a tile. A pair counts for both users.

    Users with a null ``home`` are skipped. For users whose list is already full, ``floor`` and
    ``floor_id`` hold its last similarity and neighbour id, and only candidates that outrank that
    entry are returned.
    """
    tile = _Tile(members, partners, min_overlap)
    a, b, similarities, overlaps = tile.cosines()
    keys, (threshold_keys, threshold_ids), candidates = (
        _to_clipped_ranking_keys(similarities),
        _get_score_thresholds(tile.rows),
        [],
    )
    for user_idx, neighbour_idx in (a, b), (b, a):
        pairs = np.flatnonzero(keys >= threshold_keys[user_idx])
        user_idx, ids = user_idx[pairs], tile.user_ids[neighbour_idx[pairs]]
        qualifies = (keys[pairs] > threshold_keys[user_idx]) | (
            ids < threshold_ids[user_idx]
        )
        candidates.append(
            [
                x[qualifies]
                for x in (user_idx, ids, similarities[pairs], overlaps[pairs])
            ]
        )
    entries = map(np.concatenate, zip(*candidates, strict=True))
    yield _build_top_k_lists(tile.rows.select(["home", "user_id"]), k, *entries)


def _get_score_thresholds(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each user, the ranking key and neighbour id that a candidate must outrank."""
    keys = np.full(len(rows), _MIN_RANKING_KEY - 1)
    ids = np.zeros(len(rows), np.int64)
    if "floor" in rows.schema.names:
        is_full = np.asarray(rows["floor_id"].is_valid())
        keys[is_full] = _to_clipped_ranking_keys(
            rows["floor"].filter(is_full).to_numpy()
        )
        ids[is_full] = rows["floor_id"].filter(is_full).to_numpy()
    return np.where(rows["home"].is_valid(), keys, 1 - _MIN_RANKING_KEY), ids


def truncate_neighbour_lists(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Sort each neighbour list and keep its top ``k`` entries, processing the lists in chunks."""
    for batch in batches:
        for chunk in arrays.batch_slices_by_cost(
            batch["neighbour_ids"].value_lengths().to_numpy()
        ):
            entries = arrays.flatten(
                batch[chunk], "neighbour_ids", "similarities", "overlaps"
            )
            lists = _build_top_k_lists(
                batch[chunk].select(["block", "user_id"]), k, *entries
            )
            yield pa.record_batch(lists, batch.schema.names)


def _build_top_k_lists(
    users: pa.RecordBatch, k: int, user_idx, ids, similarities, overlaps
) -> list:
    """Return the columns of users that have entries, plus their top ``k`` as three list arrays.

    Ties are broken by the lower neighbour id.
    """
    order = _argsort_by_similarity(user_idx, similarities, ids)
    user_idx = user_idx[order]
    in_top_k = np.arange(len(user_idx)) - user_idx.searchsorted(user_idx) < k
    unique_idx, row = np.unique(user_idx[in_top_k], return_inverse=True)
    entries = (values[order[in_top_k]] for values in (ids, similarities, overlaps))
    return [
        *users.take(unique_idx).columns,
        *(arrays.to_list_array(row, len(unique_idx), x) for x in entries),
    ]


def _argsort_by_similarity(
    user_idx: np.ndarray, similarities: np.ndarray, ids: np.ndarray
) -> np.ndarray:
    """Argsort by user, descending similarity and id. Similarities that overflowed sort last.

    A cosine's ranking key fits in 32 bits, so it is packed with the user index for a single
    integer sort, and only ties need a second pass.
    """
    keys = (user_idx.astype(np.int64) << 32) - _to_clipped_ranking_keys(similarities)
    order = np.argsort(keys)
    keys, tied = keys[order], np.zeros(len(keys), bool)
    tied[1:] = keys[1:] == keys[:-1]
    tied[:-1] |= tied[1:]
    order[tied] = order[tied][np.lexsort((ids[order[tied]], keys[tied]))]
    return order


def _to_clipped_ranking_keys(similarities: np.ndarray) -> np.ndarray:
    keys = np.nan_to_num(arrays.to_ranking_keys(similarities), nan=_MIN_RANKING_KEY)
    return keys.clip(_MIN_RANKING_KEY, -_MIN_RANKING_KEY).astype(np.int64)
