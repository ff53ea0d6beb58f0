"""Exact running totals over an ordered key, without a hot task.

Quartile ranks, threshold curves and precision-recall areas all need
cumulative sums in value order within a group.  A window
``partitionBy(group).orderBy(value)`` would put a whole group in one task,
and a group can be most of the data (every record starts at the root leaf;
a threshold curve is one group).  Instead:

1. range-partition on ``(group, value)``, so a large group is cut into
   contiguous slices across many tasks, and sort within partitions;
2. compute slice-local running sums with an Arrow batch function;
3. write that to the session's checkpoint folder,
   which fixes every row's slice id even if executors are lost later;
4. add the totals of the group's earlier slices, a table of at most
   ``groups + partitions`` rows, with a window over slice id.

Input rows must be unique in ``(group, value)``: aggregate first.

Inputs of at most :data:`WINDOW_ROW_LIMIT` rows in total take a plain
window instead: no group can then exceed that bound, and the sampling,
checkpoint and join of the sliced path cost more than they save.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sylva.session import stored

SLICE = "_slice"

#: Largest input (rows, after aggregation) summed with a plain window.
WINDOW_ROW_LIMIT = 2_000_000


def _slice_cumsum(keys: Sequence[str], sums: Sequence[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slice_id = TaskContext.get().partitionId()
        carry_key = None
        carry = [0] * len(sums)
        for pdf in batches:
            if pdf.empty:
                continue
            out = pdf.copy()
            if keys:
                group_ids = pd.MultiIndex.from_frame(pdf[list(keys)]) if len(keys) > 1 else pd.Index(pdf[keys[0]])
                codes = pd.Series(pd.factorize(group_ids)[0], index=pdf.index)
            else:
                codes = pd.Series(0, index=pdf.index)
            first_key = tuple(pdf.iloc[0][list(keys)]) if keys else ()
            for i, s in enumerate(sums):
                local = pdf[s].groupby(codes.values).cumsum()
                if carry_key is not None and first_key == carry_key:
                    local = local.where(codes.values != 0, local + carry[i])
                out["cum_" + s] = local.values
            last = out.iloc[-1]
            carry_key = tuple(last[list(keys)]) if keys else ()
            carry = [last["cum_" + s] for s in sums]
            out[SLICE] = slice_id
            yield out

    return run


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    sums: Sequence[str],
    descending: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``cum_<s>`` (inclusive running sum in ``order`` within ``keys``) and
    ``tot_<s>`` (the group total) for each column ``s`` of ``sums``."""
    spark = df.sparkSession
    order_col = F.col(order).desc() if descending else F.col(order).asc()
    if df.count() <= WINDOW_ROW_LIMIT:
        w_run = Window.partitionBy(*keys).orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        w_all = Window.partitionBy(*keys)
        return df.select(
            *df.columns,
            *[F.sum(s).over(w_run).cast(df.schema[s].dataType).alias("cum_" + s) for s in sums],
            *[F.sum(s).over(w_all).cast(df.schema[s].dataType).alias("tot_" + s) for s in sums],
        )
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(k) for k in keys] + [order_col]
    ranged = df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
    out_schema = T.StructType(
        list(df.schema.fields)
        + [T.StructField("cum_" + s, df.schema[s].dataType, True) for s in sums]
        + [T.StructField(SLICE, T.IntegerType(), False)]
    )
    local = stored(ranged.mapInPandas(_slice_cumsum(list(keys), list(sums)), out_schema), "slices")
    per_slice = local.groupBy(SLICE, *keys).agg(*[F.sum(s).alias("sl_" + s) for s in sums])
    w_before = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*keys)
    offsets = per_slice.select(
        SLICE,
        *keys,
        *[F.coalesce(F.sum("sl_" + s).over(w_before), F.lit(0)).alias("off_" + s) for s in sums],
        *[F.sum("sl_" + s).over(w_all).alias("tot_" + s) for s in sums],
    )
    joined = local.join(offsets, [SLICE, *keys], "left")
    return joined.select(
        *df.columns,
        *[(F.col("cum_" + s) + F.col("off_" + s)).cast(df.schema[s].dataType).alias("cum_" + s) for s in sums],
        *[F.col("tot_" + s).cast(df.schema[s].dataType).alias("tot_" + s) for s in sums],
    )
