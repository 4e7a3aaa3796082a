"""A persistent keyed table where the newest version of each key wins (merge by key).

Rows are stored as Parquet partitioned by a coarse column derived from the
key (the reading date). Merging a batch touches only the partitions the
batch's keys fall in: those partitions are read back (dynamic partition
pruning through a semi join on the partition value), unioned with the batch,
reduced to the newest version per key with a ``max_by`` aggregate, and
written back with dynamic partition overwrite. The merged result is
checkpointed to the shared checkpoint folder before the write, so the job
never reads the files it replaces.

Merging is idempotent and order-free: the newest version per key is a
maximum, so re-running a batch, or merging batches in any order or
grouping, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators.joins import broadcast_if_small
from stratus.session import checkpoint_root, path_exists


class LatestTable:
    """Newest-version-per-key table at ``path``.

    ``key`` names the key columns, ``order`` the columns whose struct order
    decides the newest version, ``partition_by`` an expression of the key
    used as the storage partition.
    """

    PARTITION = "_part"

    def __init__(self, path: str, key: list[str], order: list[str], partition_by):
        self.path = path.rstrip("/")
        self.key = key
        self.order = order
        self.partition_by = partition_by

    def exists(self, spark: SparkSession) -> bool:
        return path_exists(spark, self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path).drop(self.PARTITION)

    def _reduce(self, df: DataFrame) -> DataFrame:
        values = [c for c in df.columns if c not in self.key]
        newest = F.max_by(F.struct(*[F.col(c) for c in values]),
                          F.struct(*[F.col(c) for c in self.order]))
        return (df.groupBy(*self.key).agg(newest.alias("_v"))
                .select(*self.key, *[F.col(f"_v.{c}").alias(c) for c in values]))

    def merge(self, updates: DataFrame) -> None:
        spark = updates.sparkSession
        checkpoint_root(spark)
        batch = self._reduce(updates).withColumn(self.PARTITION, self.partition_by)
        if self.exists(spark):
            stored = spark.read.parquet(self.path)
            touched = broadcast_if_small(batch.select(self.PARTITION).distinct())
            existing = stored.join(touched, self.PARTITION, "left_semi")
            merged = self._reduce(existing.unionByName(batch)).withColumn(self.PARTITION, self.partition_by)
        else:
            merged = batch
        # Materialise in the shared checkpoint folder, cutting the lineage back to the stored files.
        merged = merged.checkpoint(eager=True)
        # Rebalance by partition: about one file per stored partition, large partitions split by AQE.
        (merged.hint("rebalance", self.PARTITION).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(self.PARTITION).parquet(self.path))


class LatestLog:
    """Merge-on-read variant of ``LatestTable`` for continuous feeds.

    Each batch appends its rows, reduced to the newest version per key, to
    its own folder ``deltas/batch=<id>``; writing a batch again replaces that
    folder, so a replayed micro-batch changes nothing. Reading reduces the
    current base and all newer deltas with one ``max_by`` aggregate.
    ``compact`` folds the deltas into a new base (written to its own attempt
    folder; a marker naming the base and the last folded batch is written
    last), after which those deltas are skipped by partition pruning.
    A batch thus writes only its own rows instead of rewriting the
    partitions it touches.
    """

    def __init__(self, path: str, key: list[str], order: list[str]):
        self.path = path.rstrip("/")
        self.key = key
        self.order = order

    def _reduce(self, df: DataFrame) -> DataFrame:
        values = [c for c in df.columns if c not in self.key]
        newest = F.max_by(F.struct(*[F.col(c) for c in values]),
                          F.struct(*[F.col(c) for c in self.order]))
        return (df.groupBy(*self.key).agg(newest.alias("_v"))
                .select(*self.key, *[F.col(f"_v.{c}").alias(c) for c in values]))

    def append(self, updates: DataFrame, batch_id: int) -> None:
        out = f"{self.path}/deltas/batch={int(batch_id)}"
        self._reduce(updates).write.mode("overwrite").parquet(out)

    def _base(self, spark: SparkSession) -> tuple[str | None, int]:
        from stratus.session import completed_attempt
        attempt = completed_attempt(spark, f"{self.path}/base")
        if attempt is None:
            return None, -1
        name, folded = attempt.rsplit("/", 1)[-1].rsplit("@", 1)
        return f"{self.path}/base/{name}", int(folded)

    def read(self, spark: SparkSession) -> DataFrame:
        base, folded = self._base(spark)
        parts = []
        if path_exists(spark, f"{self.path}/deltas"):
            deltas = spark.read.parquet(f"{self.path}/deltas")
            parts.append(deltas.where(F.col("batch") > folded).drop("batch"))
        if base is not None:
            parts.append(spark.read.parquet(base))
        if not parts:
            raise FileNotFoundError(f"no rows written to {self.path}")
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        return self._reduce(rows)

    def compact(self, spark: SparkSession) -> None:
        from stratus.session import mark_complete, new_attempt
        if not path_exists(spark, f"{self.path}/deltas"):
            return
        last = spark.read.parquet(f"{self.path}/deltas").agg(F.max("batch")).first()[0]
        current = self.read(spark)
        name, out = new_attempt(f"{self.path}/base")
        current.write.mode("overwrite").parquet(out)
        mark_complete(spark, f"{self.path}/base", f"{name}@{last}")


class CountLog(LatestLog):
    """A log of counts: the values of one key in different batches add up instead of replacing each other."""

    def _reduce(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.key).agg(*[F.sum(c).alias(c) for c in self.order])
