"""Message passing for matrix factorisation: cells aggregate ratings and solvers compute vectors.

Both consume and produce messages, so their steps can be chained within one task or across a
shuffle. Messages are never empty and never duplicate a Gram matrix.
"""

import io
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tastemesh.functions.arrays import STEP_ELEMENTS, batch_slices_by_cost
from tastemesh.operators.losses import Gram, Loss

USERS, MOVIES = 0, 1

MESSAGE_SCHEMA = "to int, sender int, ids binary, rows binary, share array<double>"

# Sentinel addresses, not tasks: a solver's output vectors, and its partial Gram matrices for both sides.
VECTORS, GRAMS = -1, -2

_NO_IDS = np.zeros(0, np.int64)
_NO_NUMBERS = np.zeros(0)
_MESSAGE_ARROW_TYPES = (
    pa.int32(),
    pa.int32(),
    pa.binary(),
    pa.binary(),
    pa.list_(pa.float64()),
)


class Message(NamedTuple):
    """A message between cells and solvers.

    Holds sorted ``ids`` with one row of partial sums or one vector per id or, when addressed to
    ``GRAMS``, partial Gram matrices in ``share``.
    """

    to: int
    sender: int
    ids: np.ndarray = _NO_IDS
    rows: np.ndarray = _NO_NUMBERS
    share: np.ndarray = _NO_NUMBERS


def read_messages(batches: Iterable[pa.RecordBatch]) -> list[Message]:
    """Deserialise messages and sort them by sender, so that summation is deterministic."""
    messages = []
    for batch in batches:
        for to, sender, ids, rows, share in zip(*batch.columns, strict=True):
            ids = np.frombuffer(ids.as_buffer(), np.int64)
            rows = np.frombuffer(rows.as_buffer())
            rows = rows.reshape(max(len(ids), 1), -1)
            messages.append(
                Message(to.as_py(), sender.as_py(), ids, rows, share.values.to_numpy())
            )
    return sorted(messages, key=lambda msg: msg.sender)


def write_letters(messages: Iterable[Message]) -> pa.Table:
    """Serialise messages to an Arrow table matching ``MESSAGE_SCHEMA``."""
    rows = (
        msg._replace(ids=msg.ids.tobytes(), rows=msg.rows.tobytes()) for msg in messages
    )
    schema = pa.schema(zip(Message._fields, _MESSAGE_ARROW_TYPES, strict=True))
    return pa.Table.from_pylist([row._asdict() for row in rows], schema)


def stream_messages(messages: Iterable[Message]) -> Iterator[pa.RecordBatch]:
    """Serialise messages in small batches, so a task never holds its entire output in memory."""
    buffer, n_elements = [], 0
    for msg in messages:
        buffer.append(msg)
        n_elements += msg.ids.size + msg.rows.size
        if n_elements >= STEP_ELEMENTS:
            yield from write_letters(buffer).to_batches()
            buffer, n_elements = [], 0
    if buffer:
        yield from write_letters(buffer).to_batches()


class Cell(NamedTuple):
    """A block of ratings.

    Attributes:
        ids: for each side, the distinct ids sorted by their ``solvers``.
        places: for each side, each rating's index into ``ids``.
    """

    address: int
    ratings: np.ndarray
    ids: Sequence[np.ndarray]
    solvers: Sequence[np.ndarray]
    places: Sequence[np.ndarray]

    @classmethod
    def load(cls, address: int, packed: bytes) -> "Cell":
        ratings, *side_arrays = np.load(io.BytesIO(packed)).values()
        return cls(
            address, ratings, side_arrays[0::3], side_arrays[1::3], side_arrays[2::3]
        )


def serialize_cell(ratings: pa.Table) -> bytes:
    """Serialise ratings with ``user_solver`` and ``movie_solver`` columns for ``Cell.load``."""
    arrays, buffer = [ratings["rating"]], io.BytesIO()
    for side in ("user", "movie"):
        ids, first_indices, inverse = np.unique(
            ratings[f"{side}_id"], return_index=True, return_inverse=True
        )
        solvers = ratings[f"{side}_solver"].to_numpy()[first_indices]
        order = np.argsort(solvers, kind="stable")
        arrays += [
            ids[order],
            solvers[order],
            np.argsort(order).astype(np.int32)[inverse],
        ]
    np.savez(buffer, *arrays)
    return buffer.getvalue()


class StackedModels(NamedTuple):
    """Models that are trained together, with their vectors and sums concatenated column-wise.

    Attributes:
        n_ids: the total number of users and of movies.
    """

    losses: Sequence[Loss]
    n_ids: tuple[int, int]

    @property
    def no_grams(self) -> np.ndarray:
        """Zero-initialised Gram matrices for both sides."""
        total_rank = sum(loss.rank for loss in self.losses)
        return np.zeros((2, total_rank, total_rank))

    def add_up(
        self, cell: Cell, messages: Sequence[Message], side: int
    ) -> Iterator[Message]:
        """Compute the cell's partial sums from the other side's vectors, as one message per solver."""
        fixed_vectors = np.vstack([msg.rows for msg in messages])
        n_ids = len(cell.ids[side])
        sums = np.zeros((sum(loss.n_sums for loss in self.losses), n_ids))
        for loss, vector_slice, sum_slice in self._spans():
            vectors = np.ascontiguousarray(fixed_vectors[:, vector_slice].T)
            # Gather vectors for one batch of ratings at a time. Each batch scans all the sums.
            batch_size = max(n_ids, STEP_ELEMENTS // loss.rank)
            for start in range(0, len(cell.ratings), batch_size):
                batch = slice(start, start + batch_size)
                target_idx = cell.places[side][batch].astype(np.intp)
                fixed_idx = cell.places[1 - side][batch]
                terms = loss.terms(cell.ratings[batch], vectors.take(fixed_idx, axis=1))
                for total, term in zip(sums[sum_slice], terms, strict=True):
                    total += np.bincount(target_idx, term, n_ids)
        return build_solver_messages(cell, side, sums.T)

    def solve(
        self, messages: Sequence[Message], side: int, grams: np.ndarray
    ) -> Iterator[Message]:
        """Aggregate the partial sums in ``messages`` and solve for each id's vector.

        Any partial Gram matrices among the messages are added to ``grams`` for the solve.
        """
        partial_grams = (
            msg.share.reshape(grams.shape) for msg in messages if msg.to == GRAMS
        )
        partial_grams, messages = sum(partial_grams, self.no_grams), [
            msg for msg in messages if msg.to >= 0
        ]
        ids = np.unique(np.concatenate([msg.ids for msg in messages]))
        sums = np.zeros((len(ids), messages[0].rows.shape[1]))
        for msg in messages:
            sums[ids.searchsorted(msg.ids)] += msg.rows
        gram = (grams + partial_grams)[1 - side]
        n_fixed = self.n_ids[1 - side]
        batches = list(batch_slices_by_cost(np.full(len(sums), sums.shape[1])))
        vectors = [
            np.vstack(
                [
                    loss.solve(sums[batch, sum_slice], Gram(gram[dims, dims], n_fixed))
                    for batch in batches
                ]
            )
            for loss, dims, sum_slice in self._spans()
        ]
        return _build_replies(messages, side, ids, np.hstack(vectors), partial_grams)

    def start(self, messages: Sequence[Message]) -> Iterator[Message]:
        """Reply as ``solve`` does, using the initial movie vectors from the sender ``VECTORS``."""
        initial = [(msg.ids, msg.rows) for msg in messages if msg.sender == VECTORS]
        ids, vectors = map(np.concatenate, zip(*initial, strict=True))
        order = np.argsort(ids)
        return _build_replies(
            messages[len(initial) :], MOVIES, ids[order], vectors[order], self.no_grams
        )

    def solve_in_place(
        self, cell: Cell, messages: Sequence[Message], grams
    ) -> Iterator[Message]:
        """Run ``add_up`` and ``solve`` locally for users whose ratings are all in this cell."""
        return self.solve(list(self.add_up(cell, messages, USERS)), USERS, grams)

    def there_and_back(
        self, cell: Cell, messages: Sequence[Message], grams
    ) -> list[Message]:
        """Run ``solve_in_place``, then ``add_up`` for the movies, without shuffling user vectors."""
        _, gram_message, reply = self.solve_in_place(cell, messages, grams)
        return [gram_message, *self.add_up(cell, [reply], MOVIES)]

    def _spans(self) -> Iterator[tuple[Loss, slice, slice]]:
        """Yield each loss with its column slices into the stacked vectors and the stacked sums."""
        widths = [loss.rank for loss in self.losses], [
            loss.n_sums for loss in self.losses
        ]
        slices = (
            [slice(*bounds) for bounds in pairwise(accumulate(w, initial=0))]
            for w in widths
        )
        return zip(self.losses, *slices, strict=True)


def build_solver_messages(
    cell: Cell, side: int, rows: np.ndarray = _NO_NUMBERS
) -> Iterator[Message]:
    """Build one message per solver of a cell's ids. Without ``rows``, each only requests vectors."""
    solvers, starts = np.unique(cell.solvers[side], return_index=True)
    chunks = (np.split(values, starts[1:]) for values in (cell.ids[side], rows))
    return (
        Message(to, cell.address, *payload)
        for to, *payload in zip(solvers, *chunks, strict=True)
    )


def _build_replies(
    requests: Sequence[Message], side: int, ids, vectors, partial_grams
) -> Iterator[Message]:
    """Yield a solver's vectors, its partial Gram matrices, and the vectors each cell requested."""
    solver = requests[0].to
    partial_grams[side] += vectors.T @ vectors
    yield Message(VECTORS, solver, ids, vectors)
    yield Message(GRAMS, solver, share=partial_grams.ravel())
    for request in requests:
        yield Message(
            request.sender, solver, request.ids, vectors[ids.searchsorted(request.ids)]
        )
