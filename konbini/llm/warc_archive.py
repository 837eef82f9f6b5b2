"""Web archives in the WARC format, written and read as chunks.

A payload is cut into chunks of bounded size, and each chunk becomes one WARC
segment: the record itself, then ``continuation`` records. To Spark an
archive is a table of ``(record_id, chunk)`` rows on any file system it
reaches, so a large payload is never held whole when it is read. Its digest is
carried from chunk to chunk.

A record whose payload another record holds already is written as a
``revisit`` of that record, without the payload.
"""

from __future__ import annotations

import hashlib
from base64 import b32encode

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from konbini.llm.lineage import settled

_VERSION, _LINE, _BLANK = "WARC/1.1", "\r\n", "\r\n\r\n"
_RECORD_URI = "urn:x-record:"
_HTTP_HEAD = f"HTTP/1.1 200 OK{_LINE}Content-Type: text/html; charset=utf-8{_BLANK}"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(data: Column) -> Column:
    """The SHA-1 of a binary column in upper-case base 32; its 160 bits are four times eight digits."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(data), at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _chunk_starts(payload: Column, chunk_bytes: int) -> Column:
    """Byte offsets at which the chunks of a payload begin.

    Besides every ``chunk_bytes``, a chunk ends within each WARC version
    mark in the payload. No segment then holds the mark, and the reader can
    tell records apart by it.
    """
    text, mark = payload.cast("string"), F.lit(_VERSION)
    marks = (F.length(payload) - F.octet_length(F.replace(text, mark, F.lit("")))) / len(_VERSION)
    within = F.transform(
        F.array_repeat(F.lit(0), marks.cast("int")),
        lambda _, i: F.octet_length(F.call_function("substring_index", text, mark, i + 1)) + len("WARC"),
    )
    even = F.sequence(F.lit(0), F.greatest(F.length(payload) - 1, F.lit(0)), F.lit(chunk_bytes))
    return F.array_sort(F.array_distinct(F.concat(even, within)))


def _header(name: str, value: Column) -> Column:
    """A header line; an empty string if the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(_LINE)), F.lit(""))


def _record_uri(record_id: Column) -> Column:
    return F.concat(F.lit(f"<{_RECORD_URI}"), F.url_encode(record_id), F.lit(">"))


def write_archive(
    records: DataFrame,
    path: str,
    id_column: str,
    uri_column: str,
    payload: Column,
    least_revisit_bytes: int = 0,
    chunk_bytes: int = 1 << 16,
) -> None:
    """Writes a WARC record for each row of ``records`` to new files in the folder ``path``.

    Of the records with equal payloads of at least ``least_revisit_bytes``
    bytes, the one with the smallest id is a ``response`` and the others
    revisit it; smaller ones are all responses. ``payload`` is binary, null
    counts as empty. A null uri has no header. The id names the record, so
    rows that repeat an id are one record and must have equal payloads.
    """
    data = F.coalesce(payload, F.lit(b""))
    rows = records.select(F.col(id_column).alias("id"), F.col(uri_column).cast("string").alias("uri"), data.alias("data"))
    rows = rows.withColumn("digest", sha1_base32(F.col("data")))
    shared = settled(
        rows.where(F.length("data") >= least_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    rows = rows.join(shared, "digest", "left").withColumn("revisit", F.coalesce(F.col("id") != F.col("first_id"), F.lit(False)))

    starts = F.when(F.col("revisit"), F.array(F.lit(0))).otherwise(_chunk_starts(F.col("data"), chunk_bytes))
    chunks = rows.withColumn("starts", starts).select("*", F.posexplode("starts").alias("chunk", "start"))
    last, segmented = F.col("chunk") == F.size("starts") - 1, F.size("starts") > 1
    end = F.when(last, F.length("data")).otherwise(F.get("starts", F.col("chunk") + 1))
    size = F.when(F.col("revisit"), 0).otherwise(end - F.col("start"))
    body = F.substring(F.col("data"), F.col("start") + 1, size).cast("string")
    http = F.when(F.col("chunk") == 0, F.lit(_HTTP_HEAD)).otherwise("")

    name = F.coalesce(F.col("id").cast("string"), F.lit(""))
    first = F.col("chunk") == 0
    kind = F.when(~first, "continuation").when(F.col("revisit"), "revisit").otherwise("response")
    # A URI can't hold white space, and the version mark must not occur in a header.
    uri = F.replace(F.regexp_replace("uri", r"[\s\p{Cntrl}]", "%20"), F.lit(_VERSION), F.lit("WARC/1%2E1"))
    headers = F.concat(
        F.lit(_VERSION + _LINE),
        _header("WARC-Type", kind),
        _header("WARC-Record-ID", _record_uri(F.when(first, name).otherwise(F.concat_ws("/", name, F.col("chunk") + 1)))),
        _header("WARC-Date", F.date_format(F.to_utc_timestamp(F.now(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", uri),
        _header("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha1:"), "digest"))),
        _header("WARC-Refers-To", F.when(F.col("revisit"), _record_uri(F.col("first_id").cast("string")))),
        _header("WARC-Profile", F.when(F.col("revisit"), _SAME_PAYLOAD)),
        _header("WARC-Segment-Number", F.when(segmented, F.col("chunk") + 1)),
        _header("WARC-Segment-Origin-ID", F.when(~first, _record_uri(name))),
        _header("WARC-Segment-Total-Length", F.when(segmented & last, F.length("data") + len(_HTTP_HEAD))),
        _header("Content-Type", F.when(first, "application/http; msgtype=response")),
        _header("Content-Length", size + F.octet_length(http)),
        F.lit(_LINE),
    )
    chunks.select(F.concat(headers, http, body)).write.option("lineSep", _BLANK).text(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The chunks of the archives in ``path``, one row per WARC segment.

    Returns ``(record_id, chunk, is_last, record_type, uri, refers_to,
    declared_digest, data)``. ``chunk`` counts from 1; ``record_type`` and
    what follows but ``data`` are null after the first.
    """
    lines = spark.read.option("lineSep", _VERSION + _LINE).text(path).where("value <> ''")
    head = F.substring_index("value", _BLANK, 1)

    def field(name: str, pattern: str = r"([^\r\n]*)") -> Column:
        found = F.regexp_extract("head", rf"(?:^|\n){name}: {pattern}", 1)
        return F.when(found != "", found)

    def record(name: str) -> Column:
        return F.url_decode(F.regexp_extract("head", rf"(?:^|\n){name}: <{_RECORD_URI}([^>]*)>", 1))

    number = F.coalesce(field("WARC-Segment-Number").cast("int"), F.lit(1))
    block = F.substring(
        F.col("value").cast("binary"), F.octet_length("head") + len(_BLANK) + 1, field("Content-Length").cast("int")
    )
    http = F.when(number == 1, F.octet_length(F.substring_index(F.col("block").cast("string"), _BLANK, 1)) + len(_BLANK))
    parts = lines.withColumn("head", head).withColumn("block", block)
    return parts.select(
        F.when(number == 1, record("WARC-Record-ID")).otherwise(record("WARC-Segment-Origin-ID")).alias("record_id"),
        number.alias("chunk"),
        (field("WARC-Segment-Number").isNull() | field("WARC-Segment-Total-Length").isNotNull()).alias("is_last"),
        F.when(number == 1, field("WARC-Type")).alias("record_type"),
        field("WARC-Target-URI").alias("uri"),
        F.when(field("WARC-Refers-To").isNotNull(), record("WARC-Refers-To")).alias("refers_to"),
        field("WARC-Payload-Digest", "sha1:([A-Z2-7]*)").alias("declared_digest"),
        F.substring(F.col("block"), F.coalesce(http, F.lit(0)) + 1, F.length("block")).alias("data"),
    )


def payload_digests(chunks: DataFrame) -> DataFrame:
    """``(record_id, payload_bytes, payload_digest)`` of the records in ``chunks(record_id, chunk, is_last, data)``.

    A record in one chunk is hashed where it is. The chunks of the others
    are brought in order, and the hash runs on from each to the next, so that
    a task holds no more than a few chunks however large the record.
    """
    one = (F.col("chunk") == 1) & F.col("is_last")
    whole = chunks.where(one).select(
        "record_id", F.length("data").cast("bigint").alias("payload_bytes"), sha1_base32(F.col("data")).alias("payload_digest")
    )

    def running(batches):
        current, sha, size, done = None, hashlib.sha1(), 0, 0
        for batch in batches:
            out = []
            for record, chunk, last, data in zip(*(column.to_pylist() for column in batch.columns)):
                if record != current:
                    current, sha, size, done = record, hashlib.sha1(), 0, 0
                if chunk == done:  # a repeated row
                    continue
                if chunk != done + 1:
                    raise ValueError(f"record {record}: segment {done + 1} is missing")
                sha.update(data)
                size, done = size + len(data), chunk
                if last:
                    out.append((record, size, b32encode(sha.digest()).decode()))
            names, sizes, digests = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), pa.array(sizes, pa.int64()), pa.array(digests, pa.string())],
                ["record_id", "payload_bytes", "payload_digest"],
            )

    in_order = (
        chunks.where(~one)
        .select("record_id", "chunk", "is_last", "data")
        .repartition("record_id")
        .sortWithinPartitions("record_id", "chunk")
    )
    return whole.unionByName(
        in_order.mapInArrow(running, "record_id string, payload_bytes bigint, payload_digest string")
    )


def archived_records(spark: SparkSession, path: str) -> DataFrame:
    """``(record_id, payload_bytes, payload_digest, record_type, refers_to)`` of the archives in ``path``.

    Size and digest are those of the full payload, for a revisit of the
    response that it refers to. Rows that repeat a record are one.
    """
    chunks = read_archive(spark, path)
    heads = chunks.where("chunk = 1").select("record_id", "record_type", "refers_to")
    heads = settled(heads.groupBy("record_id").agg(F.min("record_type").alias("record_type"), F.min("refers_to").alias("refers_to")))
    payloads = payload_digests(chunks.where("record_type = 'response' OR chunk > 1"))
    payloads = settled(payloads.dropDuplicates(["record_id"])).withColumnRenamed("record_id", "held_by")
    return heads.join(payloads, F.coalesce("refers_to", "record_id") == F.col("held_by")).select(
        "record_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
