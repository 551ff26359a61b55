"""Running values along an order, without sending a whole key to one task.

A running maximum or "the previous row" along an order is a scan.  A window
partitioned by the key alone would put every row of a key in one task, and a
single key (a topic partition, a busy result group) may hold a large share of
all rows.  These helpers split the order into blocks: each block is scanned by
its own window, and one small table holding a row per block carries values
across block boundaries.  That table has about ``rows / block size`` rows per
key, so it stays small even for a hot key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    """Join on equal columns where null equals null; keeps the left's columns."""
    if not cols:
        raise ValueError("a join needs at least one key column")
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols], *[c for c in right.columns if c not in cols])
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in cols])
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in cols])


def prior_max(df: DataFrame, keys: list[str], order: str, value: str, block: Column, out: str,
              levels: int = 1, fanout: int = 1024) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows of the same key earlier in ``order``.

    ``block`` must not decrease along ``order`` within a key (for example
    ``floor(offset / 65536)``) and must be a whole number.  Rows earlier in
    the same block are scanned by a window over (key, block); earlier blocks
    contribute through one maximum per block.  That block table is scanned
    the same way, with blocks of ``fanout`` blocks, for ``levels`` more
    levels, so a key with very many blocks is still spread over tasks.
    """
    d = df.withColumn("_blk", block)
    within = Window.partitionBy(*keys, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_within", F.max(value).over(within))
    blocks = d.groupBy(*keys, "_blk").agg(F.max(value).alias("_blk_max"))
    if levels > 0:
        name = f"_b{levels}"
        renamed = blocks.select(*keys, F.col("_blk").alias(name), "_blk_max")
        blocks = prior_max(renamed, keys, name, "_blk_max", F.floor(F.col(name) / fanout), f"_m{levels}",
                           levels - 1, fanout).select(*keys, F.col(name).alias("_blk"),
                                                      F.col(f"_m{levels}").alias("_before"))
    else:
        before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
        blocks = blocks.select(*keys, "_blk", F.max("_blk_max").over(before).alias("_before"))
    joined = _join_blocks(d, blocks, keys)
    return joined.withColumn(out, F.greatest("_within", "_before")).drop("_blk", "_within", "_before")


def previous_row(df: DataFrame, keys: list[str], order: list[str], values: list[str], block: Column,
                 prefix: str = "prev_", levels: int = 1, fanout: int = 1024) -> DataFrame:
    """Add ``prefix + v`` for each of ``values``: its value on the previous row
    of the same key along ``order`` (null on the first row).

    ``block`` is a whole number that does not decrease along ``order``; the
    table of each block's last row is scanned the same way over blocks of
    ``fanout`` blocks, for ``levels`` more levels.
    """
    d = df.withColumn("_blk", block)
    w = Window.partitionBy(*keys, "_blk").orderBy(*order)
    d = d.withColumn("_first_in_blk", F.row_number().over(w) == 1)
    for v in values:
        d = d.withColumn(f"_lag_{v}", F.lag(v).over(w))
    order_struct = F.struct(*[F.col(c) for c in order])
    blocks = d.groupBy(*keys, "_blk").agg(F.max_by(F.struct(*values), order_struct).alias("_last"))
    if levels > 0:
        name = f"_b{levels}"
        renamed = blocks.select(*keys, F.col("_blk").alias(name), "_last")
        blocks = previous_row(renamed, keys, [name], ["_last"], F.floor(F.col(name) / fanout), "_p",
                              levels - 1, fanout).select(*keys, F.col(name).alias("_blk"),
                                                         F.col("_p_last").alias("_before"))
    else:
        by_block = Window.partitionBy(*keys).orderBy("_blk")
        blocks = blocks.select(*keys, "_blk", F.lag("_last").over(by_block).alias("_before"))
    joined = _join_blocks(d, blocks, keys)
    for v in values:
        joined = joined.withColumn(
            prefix + v, F.when(F.col("_first_in_blk"), F.col(f"_before.{v}")).otherwise(F.col(f"_lag_{v}"))
        )
    return joined.drop("_blk", "_first_in_blk", "_before", *[f"_lag_{v}" for v in values])


def _join_blocks(rows: DataFrame, blocks: DataFrame, keys: list[str]) -> DataFrame:
    return null_safe_join(rows, blocks, keys + ["_blk"])


def running_total(df: DataFrame, order: list[str], block: str, value: str | None = None,
                  out: str = "total", coarse: list[str] | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` (or the row count) over all rows up to
    and including this one in ``order`` across the whole table.

    ``block`` names a column that does not decrease along ``order`` (for
    example the first order column).  Totals per block are summed along the
    block order; inside a block a window over that block adds the rest.
    ``coarse`` lists ever coarser such columns (each constant within a
    block, for example a file name above a block of its lines): the block
    totals are then summed the same way, level by level, so no level's
    table goes to a single task unless it is the coarsest one.
    """
    coarse = list(coarse or [])
    amount = F.col(value) if value else F.lit(1)
    d = df.withColumn("_amount", amount)
    totals = d.groupBy(block, *coarse).agg(F.sum("_amount").alias("_n"))
    if coarse:
        prefix = running_total(totals, [block], coarse[0], "_n", "_upto", coarse[1:])
        totals = prefix.select(block, (F.col("_upto") - F.col("_n")).alias("_base"))
    else:
        running = Window.orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
        totals = totals.select(block, F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_base"))
    within = Window.partitionBy(block).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_in", F.sum("_amount").over(within))
    joined = null_safe_join(d, totals, [block])
    return joined.withColumn(out, (F.col("_base") + F.col("_in")).cast("long")).drop("_base", "_in", "_amount")


def ordered_positions(df: DataFrame, order: list[str], block: str, out: str = "pos",
                      coarse: list[str] | None = None) -> DataFrame:
    """Add ``out``: 1-based position of each row in ``order`` over the whole table."""
    return running_total(df, order, block, None, out, coarse)
