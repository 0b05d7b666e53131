"""Per-key state functions for ``applyInPandasWithState``.

Input chunks of a key arrive unordered, so each function concatenates them and sorts by
(time, partition, offset) before applying the rule. A message older than the key's newest
processed time counts at that newest time, so state never has to be rewritten.

With ``buffered``, messages wait in state until the event-time watermark passes them and are
then processed in exact (time, partition, offset) order, whatever order the micro-batches
brought them in; an event-time timeout flushes keys that receive no new messages. Messages
newer than the watermark are held back until a later record moves it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

# The functions of this module run in Python workers; ship them by value so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ORDER = ["_us", "partition", "offset"]

TRAILING_STATE = StructType([
    StructField("times", ArrayType(LongType()), True),
    StructField("newest", LongType(), True),
    StructField("last_alert", LongType(), True),
])

BUFFERED_STATE = StructType([
    *TRAILING_STATE.fields,
    StructField("pending_us", ArrayType(LongType()), True),
    StructField("pending_partition", ArrayType(LongType()), True),
    StructField("pending_offset", ArrayType(LongType()), True),
])

COUNT_OUTPUT = StructType([
    StructField("partition", LongType(), True),
    StructField("offset", LongType(), True),
    StructField("_us", LongType(), True),
    StructField("district_key", StringType(), True),
    StructField("event_count", LongType(), True),
])


def _sorted_batch(chunks: Iterator[pd.DataFrame]) -> pd.DataFrame:
    frames = [c for c in chunks if len(c)]
    if not frames:
        return pd.DataFrame(columns=ORDER)
    batch = pd.concat(frames, ignore_index=True) if len(frames) > 1 else frames[0]
    return batch.sort_values(ORDER, kind="mergesort").reset_index(drop=True)


def _trailing(state_times: np.ndarray, newest: int | None, times: np.ndarray, window_us: int):
    """Effective times, counts and the times to keep for one key and one batch."""
    floor = newest if newest is not None else np.iinfo(np.int64).min
    effective = np.maximum(times, floor)
    effective = np.maximum.accumulate(effective) if len(effective) else effective
    combined = np.concatenate([state_times, effective])
    positions = np.arange(len(state_times) + 1, len(combined) + 1)
    expired = np.searchsorted(combined, effective - window_us, side="right")
    counts = positions - expired
    last = effective[-1] if len(effective) else floor
    keep = combined[combined > last - window_us]
    return effective, counts, keep, (int(last) if len(combined) else newest)


def _load(state, buffered: bool):
    if not state.exists:
        empty = np.zeros(0, dtype=np.int64)
        return empty, None, None, pd.DataFrame({c: empty for c in ORDER})
    values = state.get
    times, newest, last_alert = values[0], values[1], values[2]
    pending = pd.DataFrame({c: np.zeros(0, dtype=np.int64) for c in ORDER})
    if buffered:
        pending = pd.DataFrame({"_us": np.asarray(values[3] or [], dtype=np.int64),
                                "partition": np.asarray(values[4] or [], dtype=np.int64),
                                "offset": np.asarray(values[5] or [], dtype=np.int64)})
    return np.asarray(times or [], dtype=np.int64), newest, last_alert, pending


def _ready(key, chunks, state, buffered: bool):
    """The messages to process now, in order, and the key's loaded state."""
    state_times, newest, last_alert, pending = _load(state, buffered)
    batch = pd.DataFrame(columns=ORDER) if state.hasTimedOut else _sorted_batch(chunks)
    batch = batch[ORDER].astype("int64") if len(batch) else pd.DataFrame(
        {c: np.zeros(0, dtype=np.int64) for c in ORDER})
    if not buffered:
        return batch, state_times, newest, last_alert, pending.iloc[0:0]
    waiting = pd.concat([pending, batch], ignore_index=True).sort_values(ORDER, kind="mergesort")
    watermark_us = state.getCurrentWatermarkMs() * 1000
    due = waiting["_us"].to_numpy() <= watermark_us
    return waiting[due].reset_index(drop=True), state_times, newest, last_alert, \
        waiting[~due].reset_index(drop=True)


def _save(state, buffered: bool, keep, newest, last_alert, held: pd.DataFrame) -> None:
    values = (keep.tolist(), newest, last_alert)
    if buffered:
        values += (held["_us"].tolist(), held["partition"].tolist(), held["offset"].tolist())
        if len(held):
            state.setTimeoutTimestamp(int(held["_us"].min() // 1000) + 1)
    state.update(values)


def _rows(key, batch: pd.DataFrame, positions, times, counts) -> pd.DataFrame:
    rows = np.asarray(positions, dtype=np.int64)
    return pd.DataFrame({
        "partition": batch["partition"].to_numpy(dtype=np.int64)[rows],
        "offset": batch["offset"].to_numpy(dtype=np.int64)[rows],
        "_us": np.asarray(times, dtype=np.int64)[rows],
        "district_key": key[0],
        "event_count": np.asarray(counts, dtype=np.int64)[rows],
    })


def trailing_count_fn(window_us: int, buffered: bool = False):
    """Emit every message with its key's count in the trailing window."""

    def fn(key, chunks, state):
        batch, state_times, newest, last_alert, held = _ready(key, chunks, state, buffered)
        times = batch["_us"].to_numpy(dtype=np.int64)
        effective, counts, keep, newest = _trailing(state_times, newest, times, window_us)
        _save(state, buffered, keep, newest, last_alert, held)
        yield _rows(key, batch, np.arange(len(batch)), times, counts)

    return fn
