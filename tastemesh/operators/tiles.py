"""Co-partition several tables into size-bounded tiles, each processed within a single task.

A matrix product has far more terms than its inputs have entries. Spark therefore shuffles only the
inputs into tiles, and the terms are materialised only as arrays inside a task. A tile is one *part*
of a *block*; a block that is too large for one task is split into as many parts as needed.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastemesh.operators.keyed import broadcast_if_small, lookup_join, stack
from tastemesh.sources.tables import arrow_schema
from tastemesh.sources.workspace import checkpoint_with

TILE_KEY = ("block", "part")

_EXPLODE_PARTS_SQL = "explode(sequence(0L, parts - 1))"


class BlockSplitter:
    """Split skewed blocks into enough parts to keep row count, or total weight, within a limit.

    Block sizes are computed eagerly, so ``rows`` should be cheap to re-read. Usually no block is
    oversized, in which case splitting adds no overhead to the query plan. ``total`` is an upper
    bound on the size of any block; if it is within the limit, the size check is skipped. Blocks are
    identified by the integer column ``key``.

    Attributes:
        needed: Whether any block has more than one part.
    """

    def __init__(
        self,
        rows: DataFrame,
        limit: int,
        weight: str | None = None,
        total: float = math.inf,
        key: str = "block",
    ):
        self.needed, self._key = total > limit, key
        if self.needed:
            part_counts = rows.groupBy(key).agg(
                F.expr(f"ceil(sum({weight or 1}) / {limit}) AS parts")
            )
            oversized, n_oversized = checkpoint_with(
                part_counts.filter("parts > 1"), "count(*)"
            )
            self.needed = n_oversized > 0
            self._oversized = broadcast_if_small(oversized, n_oversized)

    def with_parts(self, rows: DataFrame) -> DataFrame:
        """Add a ``parts`` column with the number of parts in each row's block."""
        if not self.needed:
            return rows.selectExpr("*", "1L AS parts")
        return lookup_join(rows, self._oversized, self._key, "left").fillna(
            {"parts": 1}
        )

    def divide(self, rows: DataFrame, key: str) -> DataFrame:
        """Assign each row to one ``part`` by hashing ``key``. Use for the side that is split."""
        return self._placed(rows, part=hash_to_part_sql(uniform_hash_sql(key)))

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row to every ``part``. Use for the side that is not split."""
        return self._placed(rows, part=_EXPLODE_PARTS_SQL)

    def down(self, rows: DataFrame, key: str) -> DataFrame:
        """Hash each row to one ``part`` and replicate it to every ``lane``.

        Use with ``across`` to split both sides into a square grid.
        """
        return self._placed(
            rows, part=hash_to_part_sql(uniform_hash_sql(key)), lane=_EXPLODE_PARTS_SQL
        )

    def across(self, rows: DataFrame, key: str) -> DataFrame:
        """Hash each row to one ``lane`` and replicate it to every ``part``.

        Each row is co-located exactly once with each ``down`` row of the same block.
        """
        return self._placed(
            rows, part=_EXPLODE_PARTS_SQL, lane=hash_to_part_sql(uniform_hash_sql(key))
        )

    def _placed(self, rows: DataFrame, **salt_exprs: str) -> DataFrame:
        salt_cols = (
            f"{expr if self.needed else '0L'} AS {name}"
            for name, expr in salt_exprs.items()
        )
        return self.with_parts(rows).selectExpr(*rows.columns, *salt_cols)


def uniform_hash_sql(key: str) -> str:
    """Return SQL for a deterministic hash of the expression ``key``, uniform over [0, 2^32)."""
    return f"shiftrightunsigned(xxhash64({key}, 'part'), 32)"


def hash_to_part_sql(hash_expr: str) -> str:
    """Return SQL mapping a ``uniform_hash_sql`` value to [0, ``parts``), preserving hash order."""
    return f"shiftright({hash_expr} * parts, 32)"


def map_tiles(
    kernel: Callable[..., Iterator[Sequence]],
    schema: str,
    n_tasks: int | None = None,
    **sides: DataFrame,
) -> DataFrame:
    """Apply a function to each tile.

    Args:
        kernel: Receives one record batch per side as a keyword argument named after that side,
            and yields small batches of output columns in ``schema`` order.
        schema: Output schema.
        n_tasks: If set, distribute tiles round-robin over this many tasks. Use for a small number
            of expensive tiles, which hash partitioning would spread unevenly.
        sides: Input DataFrames, each with ``block`` and ``part`` columns.
    """
    side_names = list(sides)
    output_schema = arrow_schema(schema)

    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        inputs = {
            name: pa.RecordBatch.from_struct_array(
                tile[name].combine_chunks().flatten()
            )
            for name in side_names
        }
        for columns in kernel(**inputs):
            if len(columns[0]):
                yield pa.record_batch(list(columns), schema=output_schema)

    combined = _union_sides(sides)
    if n_tasks is None:
        # Repartition explicitly. Otherwise Spark would send all parts of a block to one task and
        # coalesce partitions by byte size, which greatly underestimates a tile's compute cost.
        n_tasks = int(combined.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return (
            combined.repartition(n_tasks, *TILE_KEY)
            .groupBy(*TILE_KEY)
            .applyInArrow(process_tile, schema)
        )
    task_id = F.expr(f"int((pmod(block, {n_tasks}) + part) % {n_tasks})")
    partitioned = combined.withColumn("task", task_id).repartitionById(n_tasks, "task")
    return partitioned.groupBy("task", *TILE_KEY).applyInArrow(process_tile, schema)


def _union_sides(sides: dict[str, DataFrame]) -> DataFrame:
    """Union all sides into one DataFrame with an array column per side.

    Each row has one struct in its own side's column and empty arrays in the others. Empty arrays
    are used because Spark's conversion to Arrow is quadratic in runs of null arrays.
    """
    side_schemas = {
        name: StructType([field for field in side.schema if field.name not in TILE_KEY])
        for name, side in sides.items()
    }

    def build_column_sql(name: str, populated: bool) -> str:
        if populated:
            return f"array(struct({', '.join(side_schemas[name].names)})) AS {name}"
        return f"CAST(array() AS array<{side_schemas[name].simpleString()}>) AS {name}"

    return stack(
        [
            side.selectExpr(
                *TILE_KEY,
                *[build_column_sql(name, name == side_name) for name in sides],
            )
            for side_name, side in sides.items()
        ]
    )
