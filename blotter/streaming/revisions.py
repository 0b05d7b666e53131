"""Stream results that stay exact whatever order records arrive in.

Micro-batches cut a topic by offset, so arrival times interleave between them, and a record can be
late by any time. Every micro-batch is therefore landed as a table, with the span of its times. What
the alert rules say of a record depends on it and on earlier ones of its district only, so a
micro-batch changes nothing before its first record of a district: its *tail*, the district's
records from there on, is worked out anew, and replaces the earlier results for the same times. In a
stream that is nearly in order, a tail is hardly longer than the micro-batch.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.operators.bursts import MINUTE_US, cooldown, hopping_counts
from blotter.operators.counts import over_threshold
from blotter.operators.windows import running_count, trailing_count
from blotter.session import staged_until_done

KEY = "district_key"


@dataclass
class Landed:
    """Rows with a time ``_us``, one folder per micro-batch, of which readers open only those whose
    times they need. A replayed micro-batch replaces its own folder."""

    root: str
    columns: str
    spans: dict[int, tuple[int, int]] | None = field(default=None, repr=False)

    def load_spans(self, spark: SparkSession) -> dict[int, tuple[int, int]]:
        """First and last time of every micro-batch; read from the tables once per program."""
        if self.spans is None:
            try:
                found = spark.read.schema(f"{self.columns}, batch_id long").parquet(self.root) \
                    .groupBy("batch_id").agg(F.min("_us"), F.max("_us")).collect()
            except AnalysisException:
                found = []  # nothing has landed yet
            self.spans = {number: (first, last) for number, first, last in found}
        return self.spans

    def add(self, rows: DataFrame, number: int) -> tuple[int, int] | None:
        """Store a micro-batch; returns its first and last time, None when it is empty."""
        spark = rows.sparkSession
        known = self.load_spans(spark)
        self.spans = {n: span for n, span in known.items() if n < number}
        rows.write.mode("overwrite").parquet(f"{self.root}/batch_id={number}")
        first, last = self.read(spark, [number]).agg(F.min("_us"), F.max("_us")).first()
        if first is None:
            return None
        self.spans[number] = (first, last)
        return first, last

    def read(self, spark: SparkSession, numbers: Iterable[int]) -> DataFrame:
        """The rows of some micro-batches, with their ``batch_id``."""
        paths = [f"{self.root}/batch_id={n}" for n in numbers]
        columns = f"{self.columns}, batch_id long"
        if not paths:
            return spark.createDataFrame([], columns)
        return spark.read.schema(columns).option("basePath", self.root).parquet(*paths)

    def between(self, spark: SparkSession, first: int | None = None, last: int | None = None) -> DataFrame:
        """The rows from ``first`` to ``last``, both included."""
        found = [n for n, (a, b) in self.load_spans(spark).items()
                 if (first is None or b >= first) and (last is None or a <= last)]
        rows = self.read(spark, found)
        if first is not None:
            rows = rows.filter(F.col("_us") >= first)
        return rows if last is None else rows.filter(F.col("_us") <= last)


class Tails:
    """The results of a rule for each micro-batch's tails, and the latest result for every time."""

    def __init__(self, root: str, arrivals: str, results: str):
        self.arrivals = Landed(f"{root}/arrivals", arrivals)
        self.starts = Landed(f"{root}/tails", f"{KEY} string, _us long")
        self.results = Landed(f"{root}/results", results)

    def land(self, rows: DataFrame, number: int) -> int | None:
        """Store a micro-batch and where its tails start; returns the first start."""
        if not self.arrivals.add(rows, number):
            self.starts.add(self.starts.read(rows.sparkSession, []).drop("batch_id"), number)
            return None
        new = self.arrivals.read(rows.sparkSession, [number])
        return self.starts.add(new.groupBy(KEY).agg(F.min("_us").alias("_us")), number)[0]

    def tail(self, spark: SparkSession, number: int, before_us: int = 0) -> DataFrame:
        """The records from ``before_us`` before each district's tail on, with its start ``_from``."""
        starts = self.starts.read(spark, [number]).select(KEY, F.col("_us").alias("_from"))
        first = self.starts.load_spans(spark)[number][0]
        return self.arrivals.between(spark, first - before_us).join(starts, KEY).filter(
            F.col("_us") >= F.col("_from") - before_us)

    def current(self, spark: SparkSession, first: int | None = None, before: int | None = None) -> DataFrame:
        """The results that no later tail replaces, from the time ``first`` on.

        ``before`` leaves out that micro-batch and later ones.
        """
        self.starts.load_spans(spark)
        numbers = [n for n, (_, last) in self.results.load_spans(spark).items()
                   if (first is None or last >= first) and (before is None or n < before)]
        later = [n for n in self.starts.spans if numbers and n >= min(numbers) and (before is None or n < before)]
        replaced = self.starts.read(spark, later).select(KEY, "batch_id", F.min("_us").over(
            Window.partitionBy(KEY).orderBy("batch_id").rowsBetween(1, Window.unboundedFollowing)).alias("_until"))
        found = self.results.read(spark, numbers).join(replaced, [KEY, "batch_id"]).filter(
            F.col("_until").isNull() | (F.col("_us") < F.col("_until")))
        return (found if first is None else found.filter(F.col("_us") >= first)).drop("batch_id", "_until")


class BurstAlerts(Tails):
    """Alerts of the burst rule."""

    def __init__(self, root: str, window_us: int, threshold: int, cooldown_us: int):
        rows = f"partition int, offset long, _us long, {KEY} string"
        super().__init__(root, rows, f"{rows}, event_count long")
        self.window_us, self.threshold, self.cooldown_us = window_us, threshold, cooldown_us

    def __call__(self, batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        with staged_until_done(spark):
            first = self.land(batch.select("partition", "offset", "_us", KEY), number)
            if first is None:
                return
            rows = self.tail(spark, number, self.window_us).drop("batch_id")
            counted = trailing_count(rows, KEY, "_us", ["partition", "offset"], self.window_us)
            candidates = over_threshold(counted.filter("_us >= _from"), self.threshold, inclusive=True)
            # A district's last alert before its tail may still mute it, so it goes first.
            starts = self.starts.read(spark, [number]).select(KEY, F.col("_us").alias("_from"))
            muting = self.current(spark, first - self.cooldown_us, before=number).join(starts, KEY).filter(
                "_us < _from").groupBy(KEY).agg(F.max("_us").alias("_us"))
            alerts = cooldown(candidates.drop("_from").unionByName(muting, allowMissingColumns=True),
                              KEY, "_us", ["partition", "offset"], self.cooldown_us)
            self.results.add(alerts.filter("partition is not null").select(
                "partition", "offset", "_us", KEY, "event_count"), number)


class NumberedMessages(Tails):
    """Every message past the ``threshold``-th of its district, with its number."""

    def __init__(self, root: str, threshold: int):
        rows = f"partition int, offset long, _us long, {KEY} string"
        super().__init__(root, rows, f"{rows}, event_count long")
        self.threshold = threshold
        self.totals = Landed(f"{root}/totals", f"{KEY} string, _n long, _us long")

    def __call__(self, batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        with staged_until_done(spark):
            before = max((n for n in self.totals.load_spans(spark) if n < number), default=None)
            if self.land(batch.select("partition", "offset", "_us", KEY), number) is None:
                return
            known = self.totals.read(spark, [] if before is None else [before]).drop("batch_id")
            new = self.arrivals.read(spark, [number]).select(KEY, F.lit(1).alias("_n"), "_us")
            self.totals.add(known.unionByName(new).groupBy(KEY).agg(
                F.sum("_n").alias("_n"), F.max("_us").alias("_us")), number)
            tail = self.tail(spark, number)
            # What a district had in all, less what its tail holds, is the number before the tail.
            ahead = self.totals.read(spark, [number]).select(KEY, "_n").join(
                tail.groupBy(KEY).agg(F.count("*").alias("_tail")), KEY) \
                .select(KEY, (F.col("_n") - F.col("_tail")).alias("_ahead"))
            numbered = running_count(tail.drop("_from", "batch_id"), KEY, "_us", ["partition", "offset"]) \
                .join(ahead, KEY).withColumn("event_count", F.col("event_count") + F.col("_ahead"))
            self.results.add(over_threshold(numbered, self.threshold, inclusive=False).select(
                "partition", "offset", "_us", KEY, "event_count"), number)


class BusyWindows:
    """Hopping windows with more than ``threshold`` messages, from mergeable counts per slide.

    Each micro-batch adds its counts and works out the windows that it touches. A window's count
    only grows, so its largest is the final one, and no window needs a later record to close it.
    """

    def __init__(self, root: str, threshold: int, length_us: int = 5 * MINUTE_US, slide_us: int = MINUTE_US):
        self.counts = Landed(f"{root}/counts", f"{KEY} string, _us long, _n long")
        self.windows = Landed(f"{root}/windows", f"{KEY} string, _us long, event_count long")
        self.threshold, self.length_us, self.slide_us = threshold, length_us, slide_us

    def __call__(self, batch: DataFrame, number: int) -> None:
        spark, slide = batch.sparkSession, self.slide_us
        slot = F.expr(f"_us - pmod(_us, {slide}L)")
        span = self.counts.add(batch.groupBy(KEY, slot.alias("_us")).agg(F.count("*").alias("_n")), number)
        if not span:
            return
        near = self.counts.between(spark, span[0] - self.length_us, span[1] + self.length_us)
        touched = self.counts.read(spark, [number]).select(KEY, F.explode(F.sequence(
            F.col("_us") - self.length_us + slide, F.col("_us"), F.lit(slide))).alias("_us")).distinct()
        counted = hopping_counts(near, KEY, "_us", self.length_us, slide, count="_n") \
            .select(KEY, F.unix_micros("window_start").alias("_us"), "event_count")
        self.windows.add(over_threshold(counted.join(touched, [KEY, "_us"]), self.threshold, inclusive=False),
                         number)

    def current(self, spark: SparkSession) -> DataFrame:
        """Each busy window, by its start, once."""
        return self.windows.between(spark).groupBy(KEY, "_us").agg(F.max("event_count").alias("event_count"))


class BurstEpisodes:
    """Episodes: runs of a district's messages, each less than ``gap_us`` after the one before.

    Messages in one slot of ``gap_us`` always belong together, so a micro-batch adds only its counts
    per slot and case. Slots of all micro-batches merge in any order, and a district's chain of slots
    is as long as the time it spans, however many messages arrive.
    """

    def __init__(self, root: str, gap_us: int = MINUTE_US, min_messages: int = 5):
        self.slots = Landed(f"{root}/slots", f"{KEY} string, _us long, case_number string, "
                                             "_first long, _last long, _n long")
        self.gap_us, self.min_messages = gap_us, min_messages

    def __call__(self, batch: DataFrame, number: int) -> None:
        slot = F.expr(f"_us - pmod(_us, {self.gap_us}L)")
        self.slots.add(batch.groupBy(KEY, slot.alias("_us"), "case_number").agg(
            F.min("_us").alias("_first"), F.max("_us").alias("_last"), F.count("*").alias("_n")), number)

    def current(self, spark: SparkSession) -> DataFrame:
        """``district_key, _start, _end, event_count, case_numbers`` per episode, as the records so far
        have it."""
        landed = self.slots.between(spark)
        slots = landed.groupBy(KEY, "_us").agg(
            F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.sum("_n").alias("_n"))
        in_order = Window.partitionBy(KEY).orderBy("_us")
        apart = F.col("_first") - F.lag("_last").over(in_order)
        starts = slots.withColumn("_opens", F.when(F.coalesce(apart >= self.gap_us, F.lit(True)), F.col("_first")))
        chained = starts.withColumn("_start", F.max("_opens").over(in_order))
        episodes = chained.groupBy(KEY, "_start").agg(
            F.max("_last").alias("_end"), F.sum("_n").alias("event_count")) \
            .filter(F.col("event_count") >= self.min_messages)
        # The cases join by slot, so that they don't pass through the chains.
        cases = landed.filter("case_number != ''").select(KEY, "_us", "case_number") \
            .join(chained.select(KEY, "_us", "_start"), [KEY, "_us"]) \
            .groupBy(KEY, "_start").agg(F.sort_array(F.collect_set("case_number")).alias("case_numbers"))
        return episodes.join(cases, [KEY, "_start"], "left").withColumn(
            "case_numbers", F.coalesce("case_numbers", F.array().cast("array<string>")))
