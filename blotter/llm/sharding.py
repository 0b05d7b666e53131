"""Dividing a corpus into shards without splitting groups of equal texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.session import stage
from blotter.sources.tables import read_table

SHARDS = 16
# A shard is filled with parcels of at most this part of it, each packed where its groups lie.
PARCELS_PER_SHARD = 256
# Shards that one task fills with parcels; more of them are filled in independent regions.
SHARDS_PER_REGION = 1024
# Rows of a shard that one task numbers.
NUMBERED_ROWS = 100_000


class OpenBins:
    """Open bins by the room left in them, in a balanced tree with 64 branches per node.

    A node is a bit mask of the branches that hold bins. All leaves lie equally deep, so finding
    the tightest bin takes a few steps however many bins are open.
    """

    def __init__(self, capacity: int):
        self.levels: list[dict[int, int]] = [{} for _ in range(capacity.bit_length() // 6 + 1)]
        self.bins: dict[int, list[int]] = {}

    def add(self, room: int, bin_id: int) -> None:
        self.bins.setdefault(room, []).append(bin_id)
        for masks in self.levels:
            room, branch = room >> 6, room & 63
            masks[room] = masks.get(room, 0) | 1 << branch

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return (room, bin) of the fullest bin that has room for ``size``."""
        at = size
        for level, masks in enumerate(self.levels):
            node, branch = at >> 6, at & 63
            if fitting := masks.get(node, 0) >> branch << branch:
                at = node << 6 | _lowest(fitting)
                for below in reversed(self.levels[:level]):
                    at = at << 6 | _lowest(below[at])
                return at, self._take(at)
            at = node + 1
        return None

    def _take(self, room: int) -> int:
        bin_id = self.bins[room].pop()
        if not self.bins[room]:
            del self.bins[room]
            for masks in self.levels:
                node, branch = room >> 6, room & 63
                masks[node] &= ~(1 << branch)
                if masks[node]:
                    break
                del masks[node]
                room = node
        return bin_id


def _lowest(mask: int) -> int:
    return (mask & -mask).bit_length() - 1


def best_fit(sizes: Iterable[int], capacity: int) -> Iterator[int]:
    """The bin of each size: the fullest one with room for it, else a new one.

    Sizes that come in descending order make this best-fit-decreasing. One beyond ``capacity``
    gets a bin of its own.
    """
    bins, opened = OpenBins(max(capacity, 1)), 0
    for size in sizes:
        room, bin_id = bins.take_tightest(size) or (capacity, opened)
        opened += bin_id == opened
        if room > size:
            bins.add(room - size, bin_id)
        yield bin_id


def even_bins(sizes: list[int], bins: int) -> list[int]:
    """Pack descending ``sizes`` into at most ``bins`` bins that are as equally full as possible.

    A size beyond an equal share of the rest takes a bin alone. The others go by best fit into
    the smallest capacity that needs no more bins, found by halving.
    """
    alone, rest = 0, sum(sizes)
    while alone < min(bins - 1, len(sizes)) and sizes[alone] * (bins - alone) >= rest:
        rest -= sizes[alone]
        alone += 1
    others, left = sizes[alone:], bins - alone
    if not others:
        return list(range(alone))
    low = max(others[0], -(-rest // left))
    high = low + others[0]
    placed = None
    while placed is None or low < high:
        middle = (low + high) // 2 if placed is not None else high
        found = list(best_fit(others, middle))
        if max(found) < left:
            placed, high = found, middle
        elif placed is None:
            high *= 2
        else:
            low = middle + 1
    return [*range(alone), *(alone + b for b in placed)]


def pack_groups(groups: DataFrame, shards: int | None = None,
                capacity: int | None = None) -> DataFrame:
    """Put indivisible groups into shards by best-fit-decreasing.

    ``groups`` has one row per ``group`` with its ``size`` (a positive bigint). Give either the
    number of ``shards``, which are then filled equally, or their ``capacity``, which then takes
    as few shards as best fit finds. A group beyond the capacity has a shard of its own.

    Groups are first packed into parcels, each by the task that holds them; then the parcels,
    whose number depends on the shards and not on the data, are packed into shards. Returns
    (``group``, ``shard``).
    """
    if (shards is None) == (capacity is None):
        raise ValueError("give either shards or capacity")
    groups = stage(groups.select("group", "size"), "shard-groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    room = capacity or max(1, -(-total // shards))
    parcel = max(1, room // PARCELS_PER_SHARD)

    def to_parcels(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        base, sizes = TaskContext.get().partitionId() << 40, []
        bins = best_fit((s for part in _kept(batches, sizes) for s in part["size"].tolist()), parcel)
        for part_bins, part in _zipped(bins, sizes):
            yield part.assign(parcel=[base + b for b in part_bins])

    placed = stage(groups.sortWithinPartitions(F.desc("size"), "group").mapInPandas(
        to_parcels, groups.schema.add("parcel", "long")), "shard-parcels")
    regions = 1 if shards else max(1, -(-total // (room * SHARDS_PER_REGION)))

    def to_shards(parcels: pd.DataFrame) -> pd.DataFrame:
        parcels = parcels.sort_values(["size", "parcel"], ascending=[False, True])
        sizes = parcels["size"].tolist()
        parcels["shard"] = even_bins(sizes, shards) if shards else list(best_fit(sizes, room))
        return parcels[["parcel", "region", "shard"]]

    packed = stage(placed.groupBy("parcel").agg(F.sum("size").alias("size"))
                   .withColumn("region", F.pmod(F.xxhash64("parcel"), F.lit(regions)))
                   .groupBy("region").applyInPandas(to_shards, "parcel long, region long, shard long"),
                   "shards")
    first = Window.orderBy("region").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (packed.groupBy("region").agg((F.max("shard") + 1).alias("n"))
               .select("region", F.coalesce(F.sum("n").over(first), F.lit(0)).alias("before")))
    numbered = packed.join(offsets, "region").select(
        "parcel", (F.col("shard") + F.col("before")).cast("int").alias("shard"))
    return placed.join(numbered, "parcel").select("group", "shard")


def _kept(batches: Iterator[pd.DataFrame], seen: list[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        seen.append(batch)
        yield batch


def _zipped(bins: Iterator[int], seen: list[pd.DataFrame]) -> Iterator[tuple[list, pd.DataFrame]]:
    """The bins of one batch at a time, with the batch; ``seen`` never holds more than one."""
    for first in bins:
        part = seen.pop()
        yield [first, *(next(bins) for _ in range(len(part) - 1))], part


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Give every document a shard of about equal bytes and a gapless ``slot`` within it.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A document's ``size`` is the
    UTF-8 bytes of its text plus 1, so that empty and NULL texts, which count as equal, take up
    room too. Equal texts share a shard. Repeated rows are documents of their own.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stage(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.unhex(F.md5(text)).alias("group")),
        "document-sizes")
    shard_of = pack_groups(rows.groupBy("group").agg(F.sum("size").alias("size")), shards)
    placed = stage(rows.join(shard_of, "group").drop("group").withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "text_crc32"),
                       F.lit(1 + rows.count() // (shards * NUMBERED_ROWS)))), "sharded-documents")
    # A shard is numbered in parts: each knows how many rows the parts before it hold.
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("shard", "part").agg(F.count("*").alias("n")).select(
        "shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id"))
    return placed.withColumn("within", within).join(parts, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("within") - 1).alias("slot"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """The documents in 16 shards of nearly equal bytes, copies of a text together."""
    return shard_documents(read_table(spark, tables, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
