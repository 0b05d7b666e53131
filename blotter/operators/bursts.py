"""Alert rules over keyed event times: trailing-window bursts with a cooldown, hopping windows
and cumulative counts.

The burst rule: an event alerts when its key's trailing count reaches ``threshold`` and the key
is not muted; an alert mutes the key for [t, t + cooldown), and muted events still count.
Whether an event alerts depends on the last *emitted* alert, which no window function
expresses. The candidates (events at or above the threshold) are put into one order and cut into
ranges of a set size. A pause of a cooldown between two candidates makes the second one alert
whatever came before, so a range can settle all candidates behind its first pause. What comes before
it depends on the last alert of the range before: the range is summed up as a function from that
alert to its own last one. These functions, one for each range, are applied in turn, and then every
range settles its open candidates. Keys must not be NULL; callers substitute a default key.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType

from blotter.functions.values import district_int
from blotter.operators.counts import over_threshold
from blotter.operators.windows import (
    RANGE_ROWS,
    SECOND_US,
    carry_over,
    floor_div,
    in_ranges,
    key_changes,
    running_count,
    trailing_count,
    with_notes,
)
from blotter.session import stage

# The functions of this module run in Python workers; ship them by value so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MINUTE_US = 60 * SECOND_US


def alert_places(times: np.ndarray, cooldown_us: int, last: int | None = None) -> list[int]:
    """Which of a key's candidates alert, by their sorted times, after an alert at ``last``."""
    places = []
    i = 0 if last is None else int(np.searchsorted(times, last + cooldown_us))
    while i < len(times):
        places.append(i)
        i = int(np.searchsorted(times, times[i] + cooldown_us))
    return places


def last_alerts(times: np.ndarray, cooldown_us: int) -> tuple[np.ndarray, np.ndarray]:
    """The last alert of candidates without a pause, for each one that can be the first to alert.

    An earlier alert mutes no candidate that is a cooldown behind the first, so only those up to
    there can be. Following the next alert of every candidate twice as far each time leads to the
    last one in few steps.
    """
    times = np.unique(times)
    following = np.searchsorted(times, times + cooldown_us)
    reached = np.where(following < len(times), following, np.arange(len(times)))
    while (further := reached[reached]).tolist() != reached.tolist():
        reached = further
    firsts = times[:int(np.searchsorted(times, times[0] + cooldown_us)) + 1]
    return firsts, times[reached[:len(firsts)]]


def _settle_ranges(key: str, time_us: str, cooldown_us: int):
    """Emit a range's alerts behind its first pause, the ``_open`` candidates before it, and one
    row that notes the range's first and last key and its last alert, depending on the first."""

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId()
        first = last = newest = alert = fields = None
        opened: list[np.ndarray] = []
        is_open = True
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            keys, times = batch.column(key), batch.column(time_us).to_numpy()
            if fields is None:
                first, last, newest, fields = keys[0].as_py(), keys[0].as_py(), int(times[0]), batch.schema
            pause = np.diff(times, prepend=newest) >= cooldown_us
            starts = key_changes(keys)
            pause[starts[1:]] = True
            pause[0] |= keys[0].as_py() != last
            runs = np.unique(np.concatenate([[0], np.flatnonzero(pause)]))
            ends = np.append(runs[1:], n)
            keep, open_rows = np.zeros(n, bool), np.zeros(n, bool)
            # A run of a single candidate behind a pause alerts; most do in quiet keys.
            single = (ends - runs == 1) & pause[runs]
            keep[runs[single]] = True
            for a, b in zip(runs[~single].tolist(), ends[~single].tolist(), strict=True):
                if is_open and a == 0 and not pause[0]:
                    opened.append(times[a:b])
                    keep[a:b] = open_rows[a:b] = True
                    continue
                places = alert_places(times[a:b], cooldown_us, None if pause[a] else alert)
                keep[[a + i for i in places]] = True
                if places:
                    alert = int(times[a + places[-1]])
            if single[-1]:
                alert = int(times[-1])
            is_open = is_open and not pause.any()
            last, newest = keys[-1].as_py(), int(times[-1])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(n, number)), pa.array(open_rows), *(
                    pa.nulls(n, t) for t in _NOTES)], [*fields.names, *_NOTE_NAMES]).filter(pa.array(keep))
        if fields is not None:
            firsts, lasts = last_alerts(np.concatenate(opened), cooldown_us) if is_open else ([], [alert])
            yield pa.RecordBatch.from_arrays(
                [*(pa.nulls(1, f.type) for f in fields), pa.array([number]), pa.array([False]), *(
                    pa.array([v], t) for v, t in zip((first, last, firsts, lasts), _NOTES, strict=True))],
                [*fields.names, *_NOTE_NAMES])

    return settle


_NOTES = [pa.string(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64())]
_NOTE_NAMES = ["_range", "_open", "_first", "_last", "_firsts", "_lasts"]


def _carry_alerts(cooldown_us: int):
    """The last alert before each range, of the key that the range starts with."""

    def carry(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = alert = None
        for batch in batches:
            found = []
            for number, first, last, firsts, lasts in zip(
                    *(batch[c] for c in ("_range", "_first", "_last", "_firsts", "_lasts")), strict=True):
                before = alert if first == key else None
                found.append((number, before))
                if not len(firsts):
                    alert = int(lasts[0])
                else:
                    at = 0 if before is None else int(np.searchsorted(firsts, before + cooldown_us))
                    alert = int(lasts[at]) if at < len(firsts) else before
                key = last
            yield pd.DataFrame({"_range": [f[0] for f in found],
                                "_before": pd.array([f[1] for f in found], "Int64")})

    return carry


def _settle_open(time_us: str, cooldown_us: int):
    """The alerts among the open candidates of ranges, given the last alert before each range."""

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = alert = None
        for batch in batches:
            if not batch.num_rows:
                continue
            times, ranges = batch.column(time_us).to_numpy(), batch.column("_range").to_numpy()
            starts = np.concatenate([[0], np.flatnonzero(np.diff(ranges)) + 1])
            keep = []
            for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(times)], strict=True):
                if ranges[a] != current:
                    current, alert = ranges[a], batch.column("_before")[a].as_py()
                places = alert_places(times[a:b], cooldown_us, alert)
                keep += [a + i for i in places]
                if places:
                    alert = int(times[keep[-1]])
            yield batch.take(pa.array(keep, pa.int64()))

    return settle


def cooldown(candidates: DataFrame, key: str, time_us: str, order: Sequence[str],
             cooldown_us: int, count: str = "event_count", range_rows: int = RANGE_ROWS) -> DataFrame:
    """Keep the candidates that alert under a mute of [t, t + cooldown) after each alert.

    Rows equal in time and ``order`` (exact repeats) are ordered by their trailing ``count``,
    which is their position, so every step sees the same sequence.
    """
    by = [time_us, *order, count]
    rows = stage(candidates, "burst-candidates")
    fields = with_notes(rows).add("_range", LongType()).add("_open", BooleanType()) \
        .add("_first", "string").add("_last", "string") \
        .add("_firsts", ArrayType(LongType())).add("_lasts", ArrayType(LongType()))
    settled = stage(in_ranges(rows, rows.count(), [key, *by], range_rows).mapInArrow(
        _settle_ranges(key, time_us, cooldown_us), fields), "settled-ranges")
    carried = carry_over(settled.filter(F.col("_first").isNotNull()).select(
        "_range", "_first", "_last", "_firsts", "_lasts"), _carry_alerts(cooldown_us), "_range long, _before long")
    found = settled.filter(F.col("_first").isNull())
    waiting = found.filter("_open").select("_range", *rows.columns).join(carried, "_range") \
        .repartition("_range").sortWithinPartitions("_range", *by)
    return found.filter("not _open").select(rows.columns).unionByName(
        waiting.mapInArrow(_settle_open(time_us, cooldown_us), waiting.schema).select(rows.columns))


def burst_alerts(events: DataFrame, key: str, time_us: str, order: Sequence[str],
                 window_us: int = 60 * SECOND_US, threshold: int = 5,
                 cooldown_us: int = 10 * SECOND_US, distinct_rows: bool = False,
                 range_rows: int = RANGE_ROWS) -> DataFrame:
    """Events that raise a burst alert, with their trailing count as ``event_count``.

    ``events`` needs the key, a time in microseconds and tie-breaking order columns; rows with a
    NULL time must already be removed. ``distinct_rows`` drops identical rows (copies) first.
    """
    counted = trailing_count(events, key, time_us, order, window_us, distinct_rows=distinct_rows,
                             range_rows=range_rows)
    candidates = over_threshold(counted, threshold, inclusive=True)
    return cooldown(candidates, key, time_us, order, cooldown_us, range_rows=range_rows)


def alert_record(df: DataFrame, key: str, ts: str, threshold: int, count: str = "event_count",
                 count_type: str = "int", severity: str = "HIGH") -> DataFrame:
    """The stored alert shape: key as sent, the key as an integer, time, count, rule, severity."""
    return df.select(
        F.col(key).alias("district_key"),
        district_int(key).alias("district"),
        F.col(ts).alias("timestamp"),
        F.col(count).cast(count_type).alias("event_count"),
        F.lit(threshold).cast("int").alias("threshold"),
        F.lit(severity).alias("severity"),
    )


def hopping_counts(events: DataFrame, key: str, time_us: str, length_us: int = 5 * MINUTE_US,
                   slide_us: int = MINUTE_US, count: str | None = None) -> DataFrame:
    """Rows per key and window [s, s + length) for every s on a multiple of ``slide``.

    With ``count``, each row stands for as many as that column says.

    Rows are first counted per key and slide bucket (one small row per non-empty bucket), and
    each bucket count is then added to the length / slide windows that contain it, so the
    expansion happens after the data has been reduced.
    """
    if length_us % slide_us:
        raise ValueError("window length must be a multiple of the slide")
    span = length_us // slide_us
    per_slot = events.groupBy(key, floor_div(time_us, slide_us).alias("_slot")) \
                     .agg((F.sum(count) if count else F.count(F.lit(1))).alias("_n"))
    spread = per_slot.withColumn("_back", F.explode(F.sequence(F.lit(0), F.lit(span - 1))))
    windows = spread.groupBy(key, (F.col("_slot") - F.col("_back")).alias("_start_slot")) \
                    .agg(F.sum("_n").alias("event_count"))
    return windows.select(
        key,
        F.timestamp_micros(F.col("_start_slot") * slide_us).alias("window_start"),
        F.timestamp_micros(F.col("_start_slot") * slide_us + length_us).alias("window_end"),
        "event_count",
    )


def hopping_alerts(events: DataFrame, key: str, time_us: str, length_us: int = 5 * MINUTE_US,
                   slide_us: int = MINUTE_US, threshold: int = 100) -> DataFrame:
    """One alert per key and hopping window holding more than ``threshold`` rows."""
    counts = hopping_counts(events, key, time_us, length_us, slide_us)
    hot = over_threshold(counts, threshold, inclusive=False)
    return hot.select(
        F.col(key).alias("district_key"),
        district_int(key).alias("district"),
        "window_start",
        F.col("window_end").alias("timestamp"),
        F.col("event_count").cast("long"),
        F.lit(threshold).cast("int").alias("threshold"),
        F.lit("HIGH").alias("severity"),
    )


def cumulative_alerts(events: DataFrame, key: str, time_us: str, order: Sequence[str],
                      threshold: int = 100, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Every event numbered above ``threshold`` within its key; there is no cooldown."""
    numbered = running_count(events, key, time_us, order, range_rows=range_rows)
    return over_threshold(numbered, threshold, inclusive=False)
