"""Write pages to WARC archives, read their records, and replace duplicate payloads with revisit records.

Only headers are shuffled. Deduplication groups them by payload digest to find each payload's original record,
repartitions the result by archive, and copies the compressed bytes of the retained records.

Tasks open archives through ``pyarrow.fs``, so folders must be on HDFS, S3, Google Cloud Storage, Azure or a shared
mount. PyArrow takes its credentials from the executors' environment, not from the Hadoop configuration.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pointshoal.llm.text import named, text_or_empty
from pointshoal.llm.warc_records import (
    HTTP_RESPONSE_CONTENT_TYPE,
    PAGE_FIELD,
    REVISIT_PROFILE,
    decode_record,
    encode_record,
    iter_gzip_members,
    build_http_headers,
    payload_digest,
    record_id,
)
from pointshoal.operators.relational import repartition_for_fanout
from pointshoal.operators.skew import Lookup
from pointshoal.sources import filesystem
from pointshoal.staging import release, stage

HEADER_SCHEMA = (
    "archive string, offset long, stored_bytes long, record_type string, record_id string, url string, date string, "
    "page_id long, refers_to_record string, http_headers binary, payload_digest string, payload_bytes long"
)
_BATCH_BYTES = 8 << 20
_BUFFER_BYTES = 1 << 20

# Maps Hadoop URL schemes to the PyArrow schemes for the same storage.
_ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "viewfs": "viewfs",
    "s3": "s3",
    "s3a": "s3",
    "s3n": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
    "wasb": "abfs",
    "wasbs": "abfss",
}


def resolve_executor_url(spark: SparkSession, folder: str) -> str:
    """Return the URL that executors use to open a folder, rejecting unsupported storage before any task starts."""
    url = (
        quote(folder, safe="/:@")
        if "://" in folder
        else filesystem.qualify_path(spark, folder)
    )
    scheme, _, location = url.partition(":")
    if scheme not in _ARROW_SCHEMES:
        raise ValueError(
            f"archives cannot be kept on {scheme} storage; use one of {', '.join(_ARROW_SCHEMES)}"
        )
    return f"{_ARROW_SCHEMES[scheme]}:{location.rstrip('/')}"


def _format_timestamp(timestamp: datetime | None = None) -> str:
    return (
        (timestamp or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )


def _open_archive(folder: str, name: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(folder)
    return fs.open_input_stream(
        f"{path}/{name}", compression=None, buffer_size=_BUFFER_BYTES
    )


@contextmanager
def _create_archive(folder: str, name: str, date: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so a failed task leaves no partial archive."""
    fs, path = FileSystem.from_uri(folder)
    temp_path = f"{path}/.{name}.{TaskContext.get().taskAttemptId()}.tmp"
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id(folder, name),
        "WARC-Date": date,
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as archive:
        archive.write(
            encode_record(
                fields, b"software: pointshoal\r\nformat: WARC File Format 1.1\r\n"
            )
        )
        yield archive
    fs.move(temp_path, f"{path}/{name}")


def _write_folder(
    df: DataFrame, folder: str, write_rows: Callable[[Iterator[dict], str], None]
) -> None:
    """Write each partition to a new or empty folder with ``write_rows``, then create the success marker."""
    spark = df.sparkSession
    url = resolve_executor_url(df.sparkSession, folder)
    if filesystem.list_child_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    filesystem.make_folder(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, 256)
            for batch in batches
            for start in range(0, batch.num_rows, 256)
        )
        write_rows(chain.from_iterable(chunk.to_pylist() for chunk in chunks), url)
        yield from ()

    df.mapInArrow(write_partition, "archive string").write.format("noop").mode(
        "overwrite"
    ).save()
    filesystem.touch(spark, f"{folder}/{filesystem.SUCCESS_MARKER}")


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write one response record per page and one ``.warc.gz`` file per partition to a new or empty folder.

    The payload is the full HTML in UTF-8, or empty if null. Records are dated ``captured_at``, which defaults to now.
    A missing URL becomes ``about:blank``, and characters that are invalid in a header are percent-encoded. A null
    id is omitted from its record. Duplicate rows each get a record. Other columns are not read, and empty input
    produces a folder without archives.
    """
    date = _format_timestamp(captured_at)

    def write_pages(rows: Iterator[dict], url: str) -> None:
        for name, archive_pages in groupby(rows, key=itemgetter("archive")):
            with _create_archive(url, name, date) as archive:
                for index, page in enumerate(archive_pages):
                    fields = {
                        "WARC-Type": "response",
                        "WARC-Record-ID": record_id(url, name, index),
                        "WARC-Date": date,
                        "WARC-Target-URI": quote(
                            page["url"] or "about:blank", safe=string.punctuation
                        ),
                        "WARC-Payload-Digest": f"sha1:{payload_digest(page['payload'])}",
                        PAGE_FIELD: page["page_id"],
                        "Content-Type": HTTP_RESPONSE_CONTENT_TYPE,
                    }
                    archive.write(
                        encode_record(
                            fields,
                            build_http_headers(page["payload"]) + page["payload"],
                        )
                    )

    records = pages.select(
        F.format_string("part-%06d.warc.gz", F.spark_partition_id()).alias("archive"),
        named(id_col).cast("long").alias("page_id"),
        named(url_col).alias("url"),
        text_or_empty(html_col).cast("binary").alias("payload"),
    )
    _write_folder(records, folder, write_pages)


def _read_records(folder: str, name: str) -> Iterator[dict]:
    with _open_archive(folder, name) as archive:
        for offset, stored_bytes, record in iter_gzip_members(archive):
            fields, http_headers, payload = decode_record(record)
            record_type, page_id = fields.get("warc-type"), fields.get(
                PAGE_FIELD.lower()
            )
            if record_type == "warcinfo":
                continue
            declared_digest, is_response = (
                fields.get("warc-payload-digest", "").removeprefix("sha1:"),
                record_type == "response",
            )
            yield {
                "archive": name,
                "offset": offset,
                "stored_bytes": stored_bytes,
                "record_type": record_type,
                "record_id": fields.get("warc-record-id"),
                "url": fields.get("warc-target-uri"),
                "date": fields.get("warc-date"),
                "page_id": int(page_id) if page_id else None,
                "refers_to_record": fields.get("warc-refers-to"),
                "http_headers": (
                    http_headers if record_type in ("response", "revisit") else None
                ),
                "payload_digest": (
                    payload_digest(payload) if is_response else declared_digest or None
                ),
                "payload_bytes": len(payload) if is_response else None,
                "payload": payload if is_response else None,
            }


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read a folder's ``.warc.gz`` records, except ``warcinfo``, as ``HEADER_SCHEMA`` plus an optional ``payload``.

    Only responses have a payload; their digest and size are computed from it. A corrupt archive fails the read.
    Payloads are never truncated, missing fields are null, and a folder without archives returns an empty DataFrame.
    """
    schema = StructType.fromDDL(HEADER_SCHEMA + ", payload binary" * payloads)
    arrow_schema = to_arrow_schema(schema)
    url = resolve_executor_url(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for name in chain.from_iterable(
            batch["archive"].to_pylist() for batch in batches
        ):
            for record in _read_records(url, name):
                buffer.append(record)
                buffered_bytes += record["stored_bytes"] + (
                    record["payload_bytes"] or 0
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
    )
    return files.select(F.substring_index("path", "/", -1).alias("archive")).mapInArrow(
        read_partition, schema
    )


def _encode_revisit_record(record: dict, folder: str) -> bytes:
    original = record["original"]
    fields = {
        "WARC-Type": "revisit",
        "WARC-Record-ID": record_id(folder, record["archive"], record["offset"]),
        "WARC-Date": record["date"],
        "WARC-Target-URI": record["url"],
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
        "WARC-Payload-Digest": f"sha1:{record['payload_digest']}",
        "WARC-Truncated": "length",
        PAGE_FIELD: record["page_id"],
        "Content-Type": HTTP_RESPONSE_CONTENT_TYPE,
    }
    return encode_record(fields, record["http_headers"])


def deduplicate_archives(
    spark: SparkSession, source: str, target: str, min_bytes: int = 0
) -> None:
    """Copy the archives in ``source`` to the new folder ``target``, storing each payload only once.

    Among responses with identical payloads of at least ``min_bytes``, including empty ones, the one with the lowest
    page id is kept. Null ids sort last, and ties are broken by earliest date, archive and offset. The duplicates, and
    any existing revisits of that payload, become revisit records with new headers that refer to the kept response.
    All other records are copied byte for byte, in their original order, after a new ``warcinfo`` record.
    """
    headers = stage(read_archives(spark, source, payloads=False))
    date = _format_timestamp()
    eligible = headers.filter(
        (F.col("record_type") == "response") & (F.col("payload_bytes") >= min_bytes)
    )
    sort_cols = (
        F.isnull("page_id").alias("unknown"),
        "page_id",
        "date",
        "archive",
        "offset",
    )
    sort_key = F.struct(*sort_cols, "record_id", "url")
    digest_groups = eligible.groupBy("payload_digest").agg(
        F.min(sort_key).alias("original"), F.count("*").alias("n")
    )
    originals = Lookup(digest_groups.filter("n > 1").drop("n"), [], ["payload_digest"])
    is_duplicate = (F.col("original.archive") != F.col("archive")) | (
        F.col("original.offset") != F.col("offset")
    )
    original = F.when(
        is_duplicate & F.col("record_type").isin("response", "revisit"),
        F.col("original"),
    )
    rewrite_plan = originals.join(headers, "left").withColumn("original", original)

    def rewrite_archives(records: Iterator[dict], url: str) -> None:
        for name, archive_records in groupby(records, key=itemgetter("archive")):
            with _open_archive(source_url, name) as reader, _create_archive(
                url, name, date
            ) as writer:
                position = 0
                for record in archive_records:
                    reader.read(record["offset"] - position)
                    compressed, position = (
                        reader.read(record["stored_bytes"]),
                        record["offset"] + record["stored_bytes"],
                    )
                    writer.write(
                        _encode_revisit_record(record, url)
                        if record["original"]
                        else compressed
                    )

    source_url = resolve_executor_url(spark, source)
    _write_folder(
        repartition_for_fanout(rewrite_plan, "archive").sortWithinPartitions(
            "archive", "offset"
        ),
        target,
        rewrite_archives,
    )
    release(headers, originals.table)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit from ``read_archives`` with its original's payload, size and page id (as ``refers_to``).

    These columns are null if the original is not in ``records``. Duplicate rows are preserved. Other columns pass
    through, except that an existing ``refers_to`` is replaced. Empty input returns an empty DataFrame.
    """
    records, is_revisit = stage(records.drop("refers_to")), F.col(
        "record_type"
    ).eqNullSafe("revisit")
    revisits = records.filter(is_revisit)
    non_revisits = records.filter(~is_revisit)
    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    originals = non_revisits.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", *payload_cols
    )
    originals = originals.join(
        revisits.select("refers_to_record").distinct(), "refers_to_record", "left_semi"
    )
    originals = Lookup(
        originals.dropDuplicates(["refers_to_record"]), ["refers_to_record"]
    )
    return non_revisits.unionByName(
        originals.join(revisits.drop(*payload_cols), "left"), allowMissingColumns=True
    )
