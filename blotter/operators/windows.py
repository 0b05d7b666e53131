"""Per-key running and trailing counts without putting a whole key into one task.

A window partitioned by district alone would give each district one task, and one district can
hold a large share of all rows. Here the rows of all keys are put into one order, by key, time and
tie-breakers, and cut into ranges of a set size, whatever the keys and times: a busy district, hour
or instant spans several ranges. Each task sums up its range in order and notes what the last key
has reached. Since only the first key of a range can have begun in an earlier one, one small row per
range is enough to carry the sums on.

- A running count sums up ones.
- A trailing count adds one at each row and takes it away again when the row leaves the window, so
  it is a running sum too.

Times are microseconds since the epoch, keys must not be NULL, and every order has explicit
tie-breakers so that results do not depend on partitioning.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from blotter.session import stage

# The functions of this module run in Python workers; ship them by value so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SECOND_US = 1_000_000
HOUR_US = 3_600 * SECOND_US

# Rows that one task sorts and sums up. More rows make more ranges, never larger ones.
RANGE_ROWS = 2_000_000


def floor_div(column: str, n: int) -> Column:
    """Exact integer floor of ``column / n`` for a long column, without a detour through
    doubles."""
    return F.expr(f"(`{column}` - pmod(`{column}`, {n}L)) div {n}L")


def in_ranges(df: DataFrame, n_rows: int, by: Sequence[str], range_rows: int = RANGE_ROWS) -> DataFrame:
    """``df`` in ranges of about ``range_rows`` rows over the columns ``by``, each range in order.

    The task with number ``i`` then reads range ``i``. ``n_rows`` is the number of rows of ``df``,
    which should be a stored table, as Spark reads a sample of it first.
    """
    return df.repartitionByRange(n_rows // range_rows + 1, *by).sortWithinPartitions(*by)


def with_notes(df: DataFrame) -> StructType:
    """The columns of ``df``, all nullable: a row that notes something about a range lacks them."""
    return StructType([StructField(f.name, f.dataType) for f in df.schema.fields])


def key_changes(keys: pa.Array) -> np.ndarray:
    """Where a new key starts in a sorted column, the first row included."""
    codes = keys.dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
    return np.concatenate([[0], np.flatnonzero(np.diff(codes)) + 1])


def carry_over(notes: DataFrame, step: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
               schema: StructType | str) -> DataFrame:
    """Go through the notes of all ranges in order, one row each.

    A single task does so, row by row, in constant memory; there is one row for RANGE_ROWS rows of
    the data. The result has at most one row per range, which is what makes it safe to broadcast.
    """
    return F.broadcast(notes.repartition(1).sortWithinPartitions("_range").mapInPandas(step, schema))


def _sum_ranges(key: str, term: str, out: str, counted_only: bool):
    """Sum up ``term`` per key inside a range; the last row notes the first key, the last one and
    the sum that the last one has reached."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId()
        first = last = None
        total, fields = 0, None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, terms = batch.column(key), batch.column(term).to_numpy()
            starts = key_changes(keys)
            sums = np.cumsum(terms)
            before = np.concatenate([[0], sums[starts[1:] - 1]])
            if fields is None:
                first, fields = keys[0].as_py(), batch.schema
            elif keys[0].as_py() == last:
                before[0] -= total
            sums -= np.repeat(before, np.diff(starts, append=len(sums)))
            last, total = keys[-1].as_py(), int(sums[-1])
            n = len(sums)
            summed = pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(sums), pa.array(np.full(n, number)), pa.nulls(n, pa.string()),
                 pa.nulls(n, pa.string())], [*fields.names, out, "_range", "_first", "_last"])
            yield summed.filter(pa.array(terms > 0)) if counted_only else summed
        if fields is not None:
            yield pa.RecordBatch.from_arrays(
                [*(pa.nulls(1, f.type) for f in fields), pa.array([total]), pa.array([number]),
                 pa.array([first], pa.string()), pa.array([last], pa.string())],
                [*fields.names, out, "_range", "_first", "_last"])

    return add_up


def _carry_sums(out: str):
    def carry(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, total = None, 0
        for batch in batches:
            found = []
            for number, first, last, n in zip(batch["_range"], batch["_first"], batch["_last"], batch[out],
                                              strict=True):
                if first == key:
                    found.append((number, key, total))
                total = total + n if last == key else n
                key = last
            yield pd.DataFrame(found, columns=["_range", "_first_key", "_before"])

    return carry


def _carried_sum(rows: DataFrame, n_rows: int, key: str, by: Sequence[str], term: str, out: str,
                 range_rows: int, counted_only: bool = False) -> DataFrame:
    """Running sum of ``term`` per key. ``counted_only`` drops the rows that take away."""
    fields = with_notes(rows).add(out, LongType()).add("_range", LongType()) \
        .add("_first", "string").add("_last", "string")
    summed = stage(in_ranges(rows, n_rows, [key, *by], range_rows).mapInArrow(
        _sum_ranges(key, term, out, counted_only), fields), "range-sums")
    notes = summed.filter(F.col("_first").isNotNull()).select("_range", "_first", "_last", out)
    carried = carry_over(notes, _carry_sums(out), "_range long, _first_key string, _before long")
    inside = summed.filter(F.col("_first").isNull()).drop("_first", "_last", term)
    joined = inside.join(carried.withColumnRenamed("_range", "_in"),
                         (F.col("_range") == F.col("_in")) & (F.col(key) == F.col("_first_key")), "left")
    return joined.withColumn(out, F.col(out) + F.coalesce("_before", F.lit(0))) \
                 .drop("_range", "_in", "_first_key", "_before")


def running_sum(df: DataFrame, key: str, time_us: str, order: Sequence[str], value: str | None,
                out: str = "event_count", range_rows: int = RANGE_ROWS) -> DataFrame:
    """Cumulative sum of ``value`` (a count of rows when None) per key in (time, order) order."""
    term = F.lit(1) if value is None else F.col(value)
    rows = stage(df.withColumn("_term", term.cast("long")), "running-rows")
    return _carried_sum(rows, rows.count(), key, [time_us, *order], "_term", out, range_rows)


def running_count(df: DataFrame, key: str, time_us: str, order: Sequence[str],
                  out: str = "event_count", range_rows: int = RANGE_ROWS) -> DataFrame:
    """Position of each row within its key in (time, order) order, from 1."""
    return running_sum(df, key, time_us, order, None, out=out, range_rows=range_rows)


def trailing_count(df: DataFrame, key: str, time_us: str, order: Sequence[str], window_us: int,
                   out: str = "event_count", distinct_rows: bool = False,
                   range_rows: int = RANGE_ROWS) -> DataFrame:
    """For each row at time t, the key's rows with time in (t - window, t], ties up to itself.

    Ties at t are ordered by ``order``; rows after the current one in that order are not
    counted, so a burst of rows in the same instant is numbered 1, 2, 3, ...
    With ``distinct_rows``, identical rows (redelivered copies) count once.
    """
    # Copies go with map-side combining, so a hot group of copies shrinks on every task.
    rows = stage(df.distinct() if distinct_rows else df, "trailing-rows")
    leaving = rows.select(key, (F.col(time_us) + F.lit(window_us)).alias(time_us),
                          F.lit(-1).cast("long").alias("_term"))
    both = rows.withColumn("_term", F.lit(1).cast("long")).unionByName(leaving, allowMissingColumns=True)
    # At the same time, rows leave the window before others enter it.
    return _carried_sum(both, 2 * rows.count(), key, [time_us, "_term", *order], "_term", out, range_rows,
                        counted_only=True)
