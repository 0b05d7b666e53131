"""Converting legacy ARC archives to WARC, and reading WARC archives."""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.session import shared_dir, stage

# Payloads below this size are stored again rather than referred to.
MIN_REVISIT_BYTES = 1000
# Records that one archive file holds, at most.
RECORDS_PER_FILE = 2_000
# Bytes of unpacked records that a task hands on at once.
BATCH_BYTES = 32 << 20

# The fields of a record's header line, by the version that the archive's first record declares.
ARC_FIELDS = {
    1: ("url", "ip", "date", "mime", "length"),
    2: ("url", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"),
}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def arc_records(content: bytes) -> Iterator[dict[str, str | bytes]]:
    """The records of an uncompressed ARC archive, with their header fields and ``body``.

    The first record, ``filedesc:``, names the version and with it the fields. Fields are told
    apart from the right, so a URL may hold spaces. The declared length alone says where a body
    ends. Line feeds between records are skipped; an unreadable header or a body that is cut off
    is an error.
    """
    at, fields = 0, ARC_FIELDS[1]
    while at < len(content):
        if content[at:at + 1] in b"\r\n":
            at += 1
            continue
        end = content.find(b"\n", at)
        line = content[at:end].decode("utf-8", "surrogateescape").rstrip("\r")
        if line.startswith("filedesc:"):
            version = content[end + 1:content.find(b"\n", end + 1)].split(b" ")[0]
            fields = ARC_FIELDS[int(version)]
            values = line.rsplit(" ", len(ARC_FIELDS[1]) - 1) if len(line.split(" ")) == 5 \
                else line.rsplit(" ", len(fields) - 1)
            record = dict(zip(ARC_FIELDS[1] if len(values) == 5 else fields, values, strict=True))
        else:
            record = dict(zip(fields, line.rsplit(" ", len(fields) - 1), strict=True))
        at = end + 1 + int(record["length"])
        if end < 0 or at > len(content):
            raise ValueError(f"the archive ends inside the record {line[:100]!r}")
        yield record | {"body": content[end + 1:at]}


def read_arc(archives: DataFrame) -> DataFrame:
    """One row per record of ARC archives given as ``path``, which no two may share, and ``content``.

    Returns what the equivalent WARC record needs: a ``record_id`` that depends on the archive's
    name and the record's place alone, the ``url`` and ISO ``date``, the HTTP header as ``http`` and
    the ``payload`` behind it with its SHA-1 ``digest``. A record that isn't HTTP is all payload.
    The archives' own ``filedesc`` records are left out.
    """
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                rows = []
                for place, record in enumerate(arc_records(content)):
                    if record["url"].startswith("filedesc:"):
                        continue
                    http, gap, payload = record["body"].partition(b"\r\n\r\n")
                    if not (gap and http.startswith(b"HTTP/")):
                        http, payload = b"", record["body"]
                    rows.append((
                        f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{place}')}",
                        record["url"].encode("utf-8", "surrogateescape").decode("utf-8", "replace"),
                        re.sub(r"(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)", r"\1-\2-\3T\4:\5:\6Z",
                               record["date"]),
                        record["mime"], http, payload, hashlib.sha1(payload).hexdigest()))
                yield pd.DataFrame(rows, columns=["record_id", "url", "date", "mime", "http",
                                                  "payload", "digest"])

    return archives.select("path", "content").mapInPandas(
        parse, "record_id string, url string, date string, mime string, http binary, "
               "payload binary, digest string")


def mark_revisits(records: DataFrame, rank: Column) -> DataFrame:
    """Add ``refers_to``: the record with the same payload and the highest ``rank``.

    It is NULL for that record itself and for payloads under ``MIN_REVISIT_BYTES``. Equal ranks are
    decided by the record id.
    """
    records = records.withColumn("_rank", F.struct(rank.alias("rank"), "record_id"))
    chosen = records.filter(F.octet_length("payload") >= MIN_REVISIT_BYTES).groupBy("digest").agg(
        F.max("_rank").alias("_top"), F.count("*").alias("_n")).filter("_n > 1") \
        .select(F.col("digest").alias("_digest"), F.col("_top.record_id").alias("_top"))
    return records.join(stage(chosen, "repeated-payloads"), F.col("digest") == F.col("_digest"), "left") \
        .withColumn("refers_to", F.when(F.col("_top") != F.col("record_id"), F.col("_top"))) \
        .drop("_rank", "_digest", "_top")


def write_warc(records: DataFrame, folder: str) -> None:
    """Write records as gzipped WARC 1.1 archives into a new folder, one file per task and more.

    A revisit keeps its HTTP header and refers to the record that holds its payload.
    """
    line = F.lit("\r\n")
    revisit = F.col("refers_to").isNotNull()
    is_http = F.length("http") > 0
    block = F.concat(F.col("http"), F.when(is_http, F.lit(b"\r\n\r\n")).otherwise(F.lit(b"")),
                     F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").when(is_http, "response")
                 .otherwise("resource")),
        F.concat(F.lit("WARC-Record-ID: <"), "record_id", F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), "url"), F.concat(F.lit("WARC-Date: "), "date"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.concat(F.lit("X-Payload-Length: "), F.octet_length("payload").cast("string")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <"), "refers_to", F.lit(">"), line,
                                 F.lit(f"WARC-Profile: {_REVISIT_PROFILE}"))),
        F.concat(F.lit("Content-Type: "), F.when(is_http, "application/http; msgtype=response")
                 .otherwise(F.col("mime"))),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    # The text writer stores the bytes as they are and adds the line feed that ends a record.
    record = F.concat(header.cast("binary"), F.lit(b"\r\n\r\n"), block, F.lit(b"\r\n\r"))
    records.select(record.cast("string").alias("value")).write \
        .option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


def warc_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields, in lower case, and the block of every record of a WARC archive.

    Only one record at a time is in memory.
    """
    while archive.readline():
        lines = iter(lambda: archive.readline().decode("utf-8", "replace").rstrip("\r\n"), "")
        fields = {name.lower(): value for name, _, value in (x.partition(": ") for x in lines)}
        yield fields, archive.read(int(fields["content-length"]))
        archive.read(4)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of a folder of gzipped WARC archives, revisits without their payload."""
    columns = ["record_id", "record_type", "url", "date", "payload_digest", "payload_bytes",
               "refers_to", "http", "payload"]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows, size = [], 0
                for fields, block in warc_records(gzip.GzipFile(fileobj=io.BytesIO(content))):
                    http, gap, payload = block.partition(b"\r\n\r\n")
                    if "application/http" not in fields["content-type"]:
                        http, payload = b"", block
                    rows.append((
                        fields["warc-record-id"].strip("<>"), fields["warc-type"],
                        fields["warc-target-uri"], fields["warc-date"],
                        fields["warc-payload-digest"].removeprefix("sha1:"),
                        int(fields["x-payload-length"]),
                        fields.get("warc-refers-to", "").strip("<>") or None,
                        http.decode("utf-8", "replace"), payload))
                    size += len(block)
                    if size > BATCH_BYTES:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=columns)

    return spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder) \
        .select("content").mapInPandas(
            parse, "record_id string, record_type string, url string, date string, payload_digest string, "
                   "payload_bytes long, refers_to string, http string, payload binary")


def http_field(http: Column, name: str) -> Column:
    """The value of a field of an HTTP header, NULL where it is absent."""
    found = F.regexp_extract(http.cast("string"), rf"(?im)^{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return F.nullif(found, F.lit(""))


def convert_archives(archives: DataFrame, rank: Column) -> DataFrame:
    """Convert ARC archives to WARC in the shared folder, and return what the new archives hold.

    ``archives`` has ``path`` and ``content``, as Spark's ``binaryFile`` source gives them. Of records
    with equal payloads the one with the highest ``rank``, an expression over the columns of
    ``read_arc``, keeps the payload and the others revisit it.
    """
    spark = archives.sparkSession
    folder = f"{shared_dir(spark)}/blotter/warc/{uuid.uuid4().hex}"
    write_warc(mark_revisits(read_arc(archives), rank), folder)
    return read_warc(spark, folder)
