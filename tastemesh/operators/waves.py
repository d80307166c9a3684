"""Run a top-k search in waves, using results from earlier waves to prune later ones.

If every partition of a search emits its own top ``k``, the candidate count grows with the number of
partitions. Partitions are therefore hashed into waves, each of which quadruples the amount searched
so far. The last entry of a full list is its threshold (``floor``), and later partitions emit only
candidates that beat it. Each wave then adds about ``3 * k`` candidates per list regardless of the
wave's size, and the results remain exact.
"""

from itertools import pairwise

WAVE_GROWTH_FACTOR = 4

# Minimum candidates per list in the first wave, as a multiple of k, so most lists get a threshold.
FIRST_WAVE_SIZE = 2


def build_wave_predicates(hash_expr: str, candidate_ratio: float) -> list[str]:
    """Return one SQL predicate per wave, such that each partition matches exactly one.

    A small search runs as a single wave.

    Args:
        hash_expr: SQL for a partition's hash in [0, 2^32); see ``tiles.uniform_hash_sql``.
        candidate_ratio: Expected candidates per list without pruning, as a multiple of ``k``.
    """
    upper_bounds = [2**32]
    while candidate_ratio >= FIRST_WAVE_SIZE * WAVE_GROWTH_FACTOR ** len(upper_bounds):
        upper_bounds.append(upper_bounds[-1] // WAVE_GROWTH_FACTOR)
    if len(upper_bounds) == 1:
        return ["true"]
    hash_ranges = pairwise([0, *reversed(upper_bounds)])
    return [
        f"{hash_expr} >= {low} AND {hash_expr} < {high}" for low, high in hash_ranges
    ]
