"""Default model parameters, and the size limits that keep every task bounded."""

from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

# Rating scale. A matrix cell counts as rated if its value is at least MIN_RATING.
MIN_RATING = 0.5
MAX_RATING = 5.0
LIKED_RATING_THRESHOLD = 4.0

# Train/test split and factor initialisation.
SEED = 42
SPLIT_WEIGHTS = (7, 3)

# Nearest-neighbour model.
MIN_OVERLAP = 10
N_NEIGHBOURS = 200
NEIGHBOURHOOD_SIZES = tuple(range(10, N_NEIGHBOURS + 1, 10))

# Matrix factorisation.
RANK = 15
REGULARISATION = 0.001
ITERATIONS = 10

# Recommendations. Scores are rounded to RANKING_DECIMALS for ranking; ties go to the lower id.
TOP_N = 5
RANKING_DECIMALS = 9

# Spark session config used by the CLI. The jobs run many steps, so these settings reduce the
# per-step overhead. They do not affect results.
SESSION_SETTINGS = {
    "spark.buffer.pageSize": "2m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.ui.explainMode": "simple",
}


@dataclass(frozen=True)
class Limits:
    """Size limits for partitioning work. They affect execution, never the results of exact jobs.

    Each can be set on the session as ``spark.tastemesh.<name>``. Work is hash-partitioned, so a
    partition can exceed its limit through normal sampling variance.

    Attributes:
        history_ratings: maximum ratings packed into one row; longer histories are sliced.
        short_history: maximum length of a history whose candidates are found by signature.
        block_users: number of users whose neighbours are computed and read as one block.
        tile_partners: number of candidate users compared with a block in one tile.
        tile_rows: maximum ratings, requests or links that one task holds in memory.
        tile_vectors: maximum vectors per side in one tile of a vector search.
        task_sum_bytes: maximum size of a training task's accumulator array.
        broadcast_keys: maximum ids in a broadcast join, each with a few numbers or one vector.
    """

    history_ratings: int = 2_048
    short_history: int = 32
    block_users: int = 256
    tile_partners: int = 2_048
    tile_rows: int = 1_000_000
    tile_vectors: int = 131_072
    task_sum_bytes: int = 256 << 20
    broadcast_keys: int = 500_000

    @classmethod
    def of(cls, spark: SparkSession) -> "Limits":
        """Read the limits from the session config, falling back to the defaults."""
        values = {
            field.name: int(
                spark.conf.get(f"spark.tastemesh.{field.name}", str(field.default))
            )
            for field in fields(cls)
        }
        if min(values.values()) < 1:
            raise ValueError(f"limits must be positive: {values}")
        return cls(**values)
