"""Tables of current ratings, kept up to date from the change feed.

Changes may arrive out of order or more than once. Deletes are kept as tombstones, so that an older,
late-arriving change cannot restore a deleted rating.
"""

from pyspark.sql import DataFrame, SparkSession

from tastemesh.operators.keyed import lookup_join
from tastemesh.operators.ratings import (
    CHANGE_ORDER,
    PAIR_KEY,
    RATING_COLUMNS,
    apply_changes,
    get_latest_ratings,
    get_latest_ratings_with_timestamp,
    get_latest_changes,
)
from tastemesh.sources.keyed_table import KeyedTable
from tastemesh.sources.tables import SCHEMAS
from tastemesh.sources.workspace import checkpoint

_RATINGS_SCHEMA = "user_id long, movie_id long, rating double"


class RatingTable:
    """A table of all current ratings, into which changes are merged periodically."""

    def __init__(self, spark: SparkSession, path: str):
        cdc_schema = (
            "from_feed boolean, rated_at timestamp, change_id long, is_delete boolean"
        )
        # Any change overrides the log. Among changes, the later timestamp wins, then the higher id.
        order_by = "from_feed", "rated_at", "change_id"
        self._table = KeyedTable(
            spark, path, f"{_RATINGS_SCHEMA}, {cdc_schema}", PAIR_KEY, order_by
        )

    def seed(self, log: DataFrame) -> None:
        """Initialise the table with the log's latest ratings, unless it already has a version."""
        cdc_exprs = (
            "false AS from_feed",
            "bigint(NULL) AS change_id",
            "false AS is_delete",
        )
        self._table.seed(
            get_latest_ratings_with_timestamp(log).selectExpr("*", *cdc_exprs)
        )

    def merge(self, changes: DataFrame) -> None:
        """Apply inserts, updates and deletes, ignoring invalid changes."""
        cdc_exprs = "true AS from_feed", "changed_at AS rated_at"
        self._table.upsert(get_latest_changes(changes).selectExpr("*", *cdc_exprs))

    def read(self) -> DataFrame:
        """Return (user_id, movie_id, rating, rated_at), excluding deleted ratings."""
        return (
            self._table.read()
            .filter("NOT is_delete")
            .select(*RATING_COLUMNS, "rated_at")
        )


class StreamingRatingState:
    """Stream state: a one-time snapshot of the log, plus the latest change per user and movie."""

    def __init__(self, log: DataFrame, output: str):
        spark = log.sparkSession
        schema = SCHEMAS["rating_changes"]
        self._changes = KeyedTable(
            spark, f"{output}/changes", schema, PAIR_KEY, CHANGE_ORDER
        )
        snapshot = KeyedTable(spark, f"{output}/ratings", _RATINGS_SCHEMA, PAIR_KEY)
        snapshot.seed(get_latest_ratings(log))
        self.at_start = snapshot.read()

    def follow(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Take in a batch of changes, and return the (user_id, movie_id) that it names."""
        changes = checkpoint(get_latest_changes(changes))
        self._changes.upsert(changes, batch_id)
        return changes.select(PAIR_KEY)

    def of(self, users: DataFrame, before: int | None = None) -> DataFrame:
        """Return the given users' current ratings, or their ratings prior to batch ``before``."""
        tables = self.at_start, self._changes.read(before)
        return apply_changes(
            *(lookup_join(df, users, "user_id", "left_semi") for df in tables)
        )
