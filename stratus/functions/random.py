"""Repeatable per-row random numbers.

``sampleBy``, ``randomSplit`` and Spark ML's default folds draw from a
per-partition generator, so their result changes when the input is
repartitioned. Here each row's draw is a hash of (purpose, seed, row identity):
the same row gets the same number on any cluster layout, and different
purposes (sample, split, fold) give independent numbers for the same row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ROW_HASH = "_row_hash"
COPY_NO = "_copy_no"

_TWO_POW_63 = float(2 ** 63)


def uniform(purpose: str, seed: int, *identity: Column) -> Column:
    """A number in [0, 1) from a 64-bit hash of the purpose, the seed and the identity columns."""
    h = F.xxhash64(F.lit(purpose), F.lit(int(seed)), *identity)
    # Clear the sign bit, scale to [0, 1).
    return (h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).cast("double") / F.lit(_TWO_POW_63))


def with_row_identity(df: DataFrame, salts: int = 64, broadcast_rows: int = 1_000_000) -> DataFrame:
    """Give every row an identity that does not depend on partitioning or row order.

    A row is identified by a hash of all its values plus a copy number that
    tells exact copies apart (0..c-1 for c copies).

    1. Row hashes occurring more than once are found by a partially
       aggregated count of the 8-byte hashes alone (no row is shuffled).
    2. Rows whose hash is unique get copy number 0 in place; the repeated
       hashes are joined by broadcast when their count is checked small.
    3. Only rows with a repeated hash are numbered: copies are counted by a
       ``groupBy`` on all values salted by input partition, so a group of
       copies holding a large share of the table is counted and regenerated
       by up to ``salts`` tasks; copy numbers continue from salt to salt
       through a window over at most ``salts`` rows per distinct row. As the
       copies are identical, which physical row receives which number does
       not matter: the output multiset is the same for any input layout.
       Distinct rows that merely share a hash are grouped apart here, so hash
       collisions cannot merge them.

    The input is scanned three times; pass a written table, not a long lineage.
    """
    cols = df.columns
    hashed = df.withColumn(ROW_HASH, F.xxhash64(*[F.col(f"`{c}`") for c in cols]))
    repeated = (hashed.groupBy(ROW_HASH).agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select(ROW_HASH))
    small = repeated.limit(broadcast_rows + 1).count() <= broadcast_rows
    repeated = F.broadcast(repeated) if small else repeated
    singles = hashed.join(repeated, ROW_HASH, "left_anti").withColumn(COPY_NO, F.lit(0).cast("long"))
    multi = hashed.join(repeated, ROW_HASH, "left_semi")
    salted = multi.withColumn("_salt", F.spark_partition_id() % F.lit(salts))
    keys = [F.col(f"`{c}`") for c in cols] + [F.col(ROW_HASH)]
    counted = salted.groupBy(*keys, "_salt").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counted.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # Dealt out again by salt: the window has brought the salts of a row together, one small row each.
    numbered = (offsets.repartition(salts, ROW_HASH, "_salt").withColumn(COPY_NO, F.explode(F.sequence(
        F.col("_offset").cast("long"), (F.col("_offset") + F.col("_n") - 1).cast("long"))))
        .drop("_salt", "_n", "_offset"))
    return singles.unionByName(numbered.select(*singles.columns))


def identity_columns() -> list[Column]:
    return [F.col(ROW_HASH), F.col(COPY_NO)]
