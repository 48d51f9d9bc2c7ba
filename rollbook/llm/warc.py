"""Write pages to WARC archives and read them back, tolerating corrupt records.

Executors stream the files one record at a time through Arrow filesystems (local or mounted, HDFS, S3 and GCS).
"""

import hashlib
import io
import logging
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, sha2, struct, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from rollbook.llm.rows import coalesce_empty
from rollbook.llm.warc_format import (
    MAX_RECORD_BYTES,
    Gap,
    Record,
    compress_record,
    format_digest,
    recover_records,
    parse_sha1_hex,
)
from rollbook.operators.joins import spread_lookup
from rollbook.sources import files
from rollbook.sources.workspace import stage, materialize_table

log = logging.getLogger(__name__)

MIN_REVISIT_BYTES = 1000
GAP = "gap"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "about:invalid"
# Control characters would corrupt a header line, and a URL ending in a WARC version would parse as a truncated header.
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]|(?<=WARC/1)\.(?=[01]$)")
_BATCH_BYTES = 8 << 20
_ENTRY_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to_record": pa.string(),
        "refers_to": pa.int64(),
        "reason": pa.string(),
    }
)


def write_archives(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row to a new folder, one ``.warc.gz`` file per partition, and return the file manifest.

    The payload is the UTF-8 encoded ``html``, or empty if null. Identical payloads of at least ``min_revisit_bytes``
    are deduplicated: the row with the largest (``page_id``, ``url``) becomes the response record, and the rest become
    revisit records that reference it. A null id sorts lowest and is omitted from the header; a null URL is written as
    ``about:invalid``. Duplicate rows produce duplicate records. Other columns are ignored. Empty input produces no
    archives.

    Each file is renamed into place once complete, and a retried task overwrites the same file. The manifest is also
    saved, last, as the ``manifest`` table.
    """
    spark = pages_df.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    output_path = files.qualify_path(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        members = (_build_gzip_member(date, **row) for row in rows)
        if first_member := next(members, None):
            yield pa.RecordBatch.from_pylist(
                [_write_archive(output_path, first_member, members)]
            )

    manifest_df = _with_revisit_targets(pages_df, min_revisit_bytes).mapInArrow(
        write_partition, "name string, records long"
    )
    return materialize_table(manifest_df, folder, "manifest")


def read_archives(
    spark: SparkSession, path: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files in a folder or glob, returning one row per valid record or gap.

    Every row has an ``archive``, ``offset`` and ``length``. Bytes that fail validation are logged and quarantined as a
    row with ``record_type`` "gap" and a ``reason``; reading resumes at the next valid record. A revisit has a null
    ``payload`` but carries the original's ``payload_bytes`` and ``payload_digest`` (hex SHA-1). The ``page_id`` and
    ``refers_to`` columns are null for archives written by other tools.
    """

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (
            archive for batch in batches for archive in batch["path"].to_pylist()
        ):
            filesystem, fs_path = _resolve_filesystem(archive)
            with io.BufferedReader(
                filesystem.open_input_file(fs_path), 1 << 20
            ) as file:
                yield from _to_record_batches(
                    _entry_to_row(archive, entry)
                    for entry in recover_records(file, max_record_bytes)
                )

    archives_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    return archives_df.select("path").mapInArrow(
        read_files, from_arrow_schema(_ENTRY_SCHEMA)
    )


def restore_pages(entries_df: DataFrame) -> DataFrame:
    """Rebuild ``page_id``, ``url`` and ``html`` from ``read_archives`` output. Orphaned revisits get null ``html``."""
    entries_df = stage(entries_df.where("record_type IN ('response', 'revisit')"))
    responses_df, revisits_df = (
        entries_df.where(col("record_type") == kind) for kind in ("response", "revisit")
    )
    originals_df = responses_df.selectExpr(
        "record_id AS refers_to_record", "payload"
    ).dropDuplicates(["refers_to_record"])
    resolved_df = spread_lookup(
        revisits_df.drop("payload"),
        originals_df,
        "refers_to_record",
        spread_by="record_id",
    )
    return responses_df.unionByName(resolved_df).selectExpr(
        "page_id", "url", "string(payload) AS html"
    )


def _with_revisit_targets(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each ``page`` and ``payload`` with the ``original`` it revisits, if any. Grouping uses digests only."""
    payload = coalesce_empty("html").cast("binary")
    page = struct(
        col("page_id").cast("long").alias("page_id"),
        col("url").cast("string").alias("url"),
        unhex(sha2(payload, 256)).alias("digest"),
    )
    payloads_df = pages_df.select(page.alias("page"), payload.alias("payload"))
    candidates_df = stage(
        payloads_df.where(length("payload") >= min_revisit_bytes).select(
            "page", "page.digest"
        )
    )
    originals_df = candidates_df.groupBy("digest").agg(
        F.max("page").alias("original"), F.min("page").alias("least")
    )
    duplicates_df = originals_df.where("least != original").drop("least")
    revisits_df = spread_lookup(
        candidates_df, duplicates_df, "digest", spread_by="page"
    ).where("page != original")
    return payloads_df.join(
        stage(revisits_df.select("page", "original").distinct()), "page", "left"
    )


def _build_gzip_member(
    date: str, page: dict, payload: bytes, original: dict | None
) -> bytes:
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": format_digest(payload),
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page["page_id"],
    }
    if not original:
        return compress_record(fields, http_header.encode() + payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Truncated": "length",
        "WARC-Refers-To": _record_id(original),
        "WARC-Refers-To-Target-URI": _target_uri(original),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
        "Payload-Length": len(payload),
    }
    return compress_record({**fields, **revisit_fields}, http_header.encode())


def _record_id(page: dict) -> str:
    name = f"{page['page_id']} {_target_uri(page)} {page['digest'].hex()}"
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _target_uri(page: dict) -> str:
    return (
        _NO_URL
        if page["url"] is None
        else _UNSAFE_IN_URL.sub(lambda match: f"%{ord(match[0]):02X}", page["url"])
    )


def _write_archive(
    folder: str, first_member: bytes, remaining_members: Iterable[bytes]
) -> dict:
    task_context = TaskContext.get()
    filesystem, fs_path = _resolve_filesystem(folder)
    filename = f"part-{task_context.partitionId():05d}.warc.gz"
    temp_path = f"{fs_path}/.{filename}.{task_context.taskAttemptId()}"
    filesystem.create_dir(fs_path)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        file.write(first_member)
        n_records = 1
        for n_records, member in enumerate(remaining_members, 2):
            file.write(member)
    filesystem.move(temp_path, f"{fs_path}/{filename}")
    return {"name": filename, "records": n_records}


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a qualified Hadoop path, which unlike a URI is not percent-encoded."""
    scheme, authority, raw_path = re.fullmatch(
        r"([^:/]+):(?://([^/]*))?(.*)", path, re.DOTALL
    ).groups("")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(raw_path)}"
    )


def _entry_to_row(archive: str, entry: Record | Gap) -> dict:
    location = {"archive": archive, "offset": entry.offset, "length": entry.length}
    if isinstance(entry, Gap):
        log.warning(
            "Quarantined %d bytes at %d of %s: %s",
            entry.length,
            entry.offset,
            archive,
            entry.reason,
        )
        return {**location, "record_type": GAP, "reason": entry.reason}
    fields = entry.fields
    url = entry.fields.get("warc-target-uri")
    if fields["warc-type"] == "revisit":
        payload = None
        size = _parse_int64(fields.get("payload-length"))
        digest = parse_sha1_hex(fields.get("warc-payload-digest"))
    else:
        payload = entry.payload
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
    return {
        **location,
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "page_id": _parse_int64(fields.get("page-id")),
        "url": None if url == _NO_URL else url,
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to_record": fields.get("warc-refers-to"),
        "refers_to": _parse_int64(fields.get("refers-to-page-id")),
    }


def _parse_int64(field: str | None) -> int | None:
    return (
        int(field)
        if re.fullmatch(r"-?[0-9]{1,19}", field or "")
        and -(2**63) <= int(field) < 2**63
        else None
    )


def _to_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("payload") or b"") + 1000
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _ENTRY_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _ENTRY_SCHEMA)
