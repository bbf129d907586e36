"""Upserts that keep the highest-ranking row for each key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, pmod, struct

from pannier.session import DYNAMIC_OVERWRITE, settings
from pannier.sources.stores import Table, WarehouseTable

SEGMENT = "segment"

# Pending changes are compacted into the base table once they exceed both this size and this fraction of its size.
# This bounds write amplification.
SETTLE_ABOVE_BYTES = 8 << 20
SETTLE_ABOVE_SHARE = 0.25

# Until then, pending changes are rewritten into fewer files whenever their file count exceeds this limit.
MOST_PENDING_FILES = 500


def get_max_row_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Return the maximum row per key, ranked by ``order``, then by the other columns left to right, with nulls lowest.

    Uses an aggregate rather than a window, so each task shuffles only one row per key however many it has read.
    """
    ranking_cols = [
        *order,
        *(name for name in df.columns if name not in (*key, *order)),
    ]
    max_rows_df = df.groupBy(*key).agg(F.max(struct(*ranking_cols)).alias("_winner"))
    return max_rows_df.select(*key, "_winner.*").select(*df.columns)


def apply_change_feed(
    sink: Table, feed_df: DataFrame, key: str, order: Sequence[str], is_deleted: Column
) -> None:
    """Apply a change feed that has the sink's columns to ``sink``.

    Only each key's latest change by ``order`` is applied: a delete if ``is_deleted``, and otherwise an upsert. Applying
    a feed is idempotent. The sink keeps no tombstones, so the feed must not omit a key's newer change while replaying
    an older one.
    """
    changes_df = get_max_row_per_key(feed_df, [key], order).withColumn(
        "is_deleted", coalesce(is_deleted, lit(False))
    )
    sink.apply_changes(changes_df, key, "is_deleted")


def assign_id_segments(
    key: str, ids_per_run: int = 2**20, segments: int = 1024
) -> Column:
    """Assign ranges of consecutive ids round-robin to a bounded number of segments, so recent ids span only a few."""
    return pmod(call_function("div", col(key), lit(ids_per_run)), lit(segments))


@dataclass(frozen=True, eq=False)
class KeyedTable:
    """A merge-on-read warehouse table with one row per ``key``, whose merge cost scales with the size of the changes.

    When two rows share a key, the greater is kept, compared column by column from the left. Merges are therefore
    idempotent and order-independent.

    A merge only appends to ``<name>_pending``. The view ``name`` resolves those changes against the base table
    ``<name>_settled``, whose unchanged rows avoid a shuffle as long as the changed keys fit Spark's broadcast
    threshold. Pending changes are periodically compacted into the base table, which rewrites the affected segments.
    ``segment`` computes a non-null partition value from the key. There must be only one writer at a time.
    """

    name: str
    key: tuple[str, ...]
    segment: Column

    @property
    def _settled(self) -> WarehouseTable:
        return WarehouseTable(f"{self.name}_settled", partition_by=(SEGMENT,))

    @property
    def _pending(self) -> WarehouseTable:
        return WarehouseTable(f"{self.name}_pending")

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the table's current rows."""
        self._refresh(spark)
        return spark.table(self.name)

    def declare(self, template_df: DataFrame) -> None:
        """Create an empty table with the schema of ``template_df`` if the table doesn't exist."""
        spark = template_df.sparkSession
        self._pending.declare(spark, template_df.schema)
        if not spark.catalog.tableExists(self.name):
            self._settled.declare(
                spark, template_df.withColumn(SEGMENT, self.segment).schema
            )
            spark.sql(
                f"CREATE VIEW {self.name} AS {self._resolving_sql(template_df.columns)}"
            )

    def merge(self, changes_df: DataFrame) -> None:
        """Deduplicate and upsert ``changes_df``, creating the table if needed. A failed job leaves it unchanged."""
        self.declare(changes_df)
        self.merge_unique(get_max_row_per_key(changes_df, self.key))

    def merge_unique(self, changes_df: DataFrame) -> None:
        """Upsert ``changes_df``, which must have one row per key, into the existing table, evaluating it only once."""
        spark = changes_df.sparkSession
        if not spark.sql(f"SHOW PARTITIONS {self._settled}").collect():
            self._settled.write(changes_df.withColumn(SEGMENT, self.segment), "append")
            return
        self._pending.write(changes_df.hint("rebalance"), "append")
        file_count, pending_bytes = self._pending.location(spark).usage()
        if (
            pending_bytes > SETTLE_ABOVE_BYTES
            and pending_bytes
            > SETTLE_ABOVE_SHARE * self._settled.location(spark).usage().bytes
        ):
            self.settle(spark)
        elif file_count > max(MOST_PENDING_FILES, pending_bytes // SETTLE_ABOVE_BYTES):
            self._pending.write(
                get_max_row_per_key(self._pending.read(spark), self.key).hint(
                    "rebalance"
                ),
                "overwrite",
            )

    def settle(self, spark: SparkSession) -> None:
        """Compact pending changes into their base table segments. If interrupted, the changes remain pending."""
        self._refresh(spark)
        pending_df = self._pending.read(spark)
        affected_segments = [
            segment
            for (segment,) in pending_df.select(self.segment).distinct().collect()
        ]
        base_df = self._settled.read(spark).where(col(SEGMENT).isin(affected_segments))
        merged_df = get_max_row_per_key(
            base_df.unionByName(pending_df.withColumn(SEGMENT, self.segment)), self.key
        )
        with settings(spark, DYNAMIC_OVERWRITE):
            merged_df.hint("rebalance", SEGMENT).write.insertInto(
                self._settled.name, overwrite=True
            )
        spark.sql(f"TRUNCATE TABLE {self._pending}")

    def _refresh(self, spark: SparkSession) -> None:
        # A streaming query merges in its own session, so this session's cached file listing may be stale.
        for table in (self._settled, self._pending):
            spark.catalog.refreshTable(table.name)

    def _resolving_sql(self, columns: Sequence[str]) -> str:
        columns_sql, key_sql = (
            ", ".join(f"`{name}`" for name in names) for names in (columns, self.key)
        )
        join_condition = " AND ".join(
            f"stored.`{name}` <=> changed.`{name}`" for name in self.key
        )
        return f"""
            SELECT {columns_sql} FROM {self._settled} stored ANTI JOIN {self._pending} changed ON {join_condition}
            UNION ALL
            SELECT winner.* FROM (
                SELECT max(struct({columns_sql})) AS winner FROM (
                    SELECT {columns_sql} FROM {self._settled} stored SEMI JOIN {self._pending} changed ON {join_condition}
                    UNION ALL
                    SELECT {columns_sql} FROM {self._pending}
                )
                GROUP BY {key_sql}
            )"""
