"""WARC archives: writing pages, making whole-file gzip archives seekable, and reading records through an index.

A single gzip stream compresses best but is not splittable: one task must read it from the start. Normalising
decompresses it once and recompresses each record as a separate gzip member. The result is still a standard `.warc.gz`,
and a sidecar offset index allows parallel reads and random access to individual records.

Tasks open archives with `pyarrow.fs`, so their folders must be on a file system that it supports.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.batches import checkpoint, freeing_shuffles, map_batches, slice_bounds
from tillbook.sources.files import FileStore

INDEX_SUFFIX = ".idx"
# WARC extension fields: the record's page id, and the id of the original page that a revisit refers to.
PAGE_FIELD = "Page-ID"
REFERRED_PAGE_FIELD = "Refers-To-Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = _MAX_HEADER_BYTES = 1 << 20
_BYTES_PER_READ_TASK = 64 << 20
_MANIFEST_SCHEMA = "source string, archive string, n_records long, error string"
_INDEX_SCHEMA = "archive string, offset long, length long, size long, record_id string, record_type string, target_uri string"
_RECORD_SCHEMA = "archive string, offset long, fields map<string, string>, http_fields map<string, string>, payload binary"


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 100) -> None:
    """Write one WARC record per row to a new folder, as one whole-file gzip archive per partition.

    The payload is `html` encoded as UTF-8, or empty if null. Payloads of at least `min_revisit_bytes` are deduplicated:
    the row with the smallest `page_id` and any duplicates of that row are responses, and the rest are revisit records
    that reference it. Null ids sort last, and a null `url` is written as `about:blank`. Long pages are not truncated,
    other columns are ignored, and empty input produces an archive with no records.
    """
    captures = pages.selectExpr(
        "CAST(page_id AS long)",
        "CAST(url AS string)",
        "coalesce(CAST(html AS binary), X'') AS payload",
    ).withColumn("digest", F.sha2("payload", 256))
    originals = checkpoint(
        captures.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.expr("min(page_id) AS first_id"), F.expr("count(*) AS copies"))
        .where("copies > 1")
    )
    records = captures.join(originals, "digest", "left").withColumn(
        "refers_to", F.nullif("first_id", "page_id")
    )
    with freeing_shuffles(pages.sparkSession):
        records.select(_build_record(datetime.now(UTC))).write.text(
            folder, compression="gzip", lineSep=_BLANK_LINE.decode()
        )


def normalise_archives(
    spark: SparkSession, source: str, target: str, level: int = 4
) -> DataFrame:
    """Rewrite the gzip archives under `source` to the new folder `target`, with one gzip member per record.

    Records are preserved byte for byte, and each archive gets a sidecar index with one JSON line per record. Only one
    compressed record is held in memory at a time. Writes are atomic and task retries produce identical bytes, so
    executor loss is safe.

    Returns a manifest with one row per file: `source`, `archive`, `n_records` and `error`. For a corrupt or truncated
    file, records before the failure are kept and `error` describes it. A file with no records gives an empty archive.
    """
    store = FileStore(spark, target)
    if store.exists(target):
        raise FileExistsError(target)
    paths = (
        spark.read.format("binaryFile")
        .load(source, pathGlobFilter="*.gz", recursiveFileLookup=True)
        .select("path")
    )
    manifest = map_batches(
        paths,
        partial(_normalise_files, store.qualified(target), level),
        _MANIFEST_SCHEMA,
    )
    manifest.write.parquet(f"{target}/manifest")
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{target}/manifest")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's `archive`, gzip member `offset` and `length`, uncompressed `size`, id, type and target URI."""
    return spark.read.json(
        folder,
        _INDEX_SCHEMA,
        mode="FAILFAST",
        pathGlobFilter=f"*{INDEX_SUFFIX}",
        recursiveFileLookup=True,
    )


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records referenced by rows from `read_index`, balancing reads across tasks regardless of file size.

    Each row has `archive`, `offset`, the WARC `fields` and `http_fields` keyed by lowercase name, and `payload`.
    """
    spark = index.sparkSession
    total_bytes = index.agg(F.sum("size")).first()[0] or 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // _BYTES_PER_READ_TASK
    )
    members = index.select("archive", "offset", "length", "size").repartitionByRange(
        num_partitions, "archive", "offset"
    )
    reader = partial(_read_members, FileStore(spark, folder).qualified(folder))
    return map_batches(
        members.sortWithinPartitions("archive", "offset"), reader, _RECORD_SCHEMA
    )


def extract_pages(records: DataFrame) -> DataFrame:
    """Extract pages from records written by `write_archives`.

    Returns `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to`, `url` and `payload`. For responses,
    size and digest are computed from the payload. Revisits have no payload, so theirs come from the headers.
    """
    is_revisit = "fields['warc-type'] = 'revisit'"
    declared_digest = "substring_index(fields['warc-payload-digest'], ':', -1)"
    return records.selectExpr(
        f"CAST(fields['{PAGE_FIELD.lower()}'] AS long) AS page_id",
        f"if({is_revisit}, CAST(http_fields['content-length'] AS long), length(payload)) AS payload_bytes",
        f"if({is_revisit}, {declared_digest}, sha2(payload, 256)) AS payload_digest",
        "fields['warc-type'] AS record_type",
        f"CAST(fields['{REFERRED_PAGE_FIELD.lower()}'] AS long) AS refers_to",
        "fields['warc-target-uri'] AS url",
        "payload",
    )


def _build_record(captured_at: datetime) -> Column:
    """Build a WARC record, excluding the terminating blank line."""

    def build_header(first_line: str, fields: dict[str, Column]) -> Column:
        lines = [
            F.concat(F.lit(f"{name}: "), value.cast("string"))
            for name, value in fields.items()
        ]
        return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))

    def build_record_id(page_id_col: str) -> Column:
        digest = F.md5(
            F.concat_ws(" ", F.lit(captured_at.isoformat()), page_id_col, "digest")
        )
        return F.regexp_replace(
            digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-a$4-$5>"
        )

    is_revisit = F.isnotnull("refers_to")
    target_uri = F.coalesce("url", F.lit("about:blank"))
    for character in " \t\r\n":
        target_uri = F.replace(target_uri, F.lit(character), F.lit(quote(character)))
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.length("payload"),
    }
    http_header = build_header("HTTP/1.1 200 OK", http_fields)
    body = F.when(is_revisit, "").otherwise(F.col("payload").cast("string"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("page_id"),
        "WARC-Date": F.lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, build_record_id("refers_to")),
        PAGE_FIELD: F.col("page_id"),
        REFERRED_PAGE_FIELD: F.col("refers_to"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header) + F.octet_length(body),
    }
    return F.concat(build_header("WARC/1.1", fields), http_header, body)


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri, safe=":/@"))


@contextmanager
def _atomic_write(uri: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file unique to this attempt, then rename it to `uri` on success."""
    fs, path = _resolve_uri(uri)
    temp_path = posixpath.join(
        posixpath.dirname(path), f".{uuid.uuid4().hex}.unfinished"
    )
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_CHUNK_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def _normalise_files(
    target: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for source in (path for batch in batches for path in batch["path"].to_pylist()):
        # Append a hash of the source path, since files in different folders may share a name.
        stem = posixpath.basename(source).partition(".")[0]
        name = f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
        fs, path = _resolve_uri(source)
        with (
            fs.open_input_stream(
                path, compression=None, buffer_size=_CHUNK_BYTES
            ) as compressed,
            _atomic_write(f"{target}/{name}{INDEX_SUFFIX}") as index,
            _atomic_write(f"{target}/{name}") as archive,
        ):
            n_records, error = _normalise_stream(
                gzip.GzipFile(fileobj=compressed, mode="rb"),
                archive,
                index,
                name,
                level,
            )
        yield [[source], [name], [n_records], [error]]


def _normalise_stream(
    stream: BinaryIO, archive: BinaryIO, index: BinaryIO, name: str, level: int
) -> tuple[int, str | None]:
    n_records = offset = 0
    try:
        while header := _read_header(stream):
            fields = _parse_fields(header)
            member, size = _compress_record(
                header, stream, int(fields.get("content-length", -1)), level
            )
            entry = {
                "archive": name,
                "offset": offset,
                "length": len(member),
                "size": size,
                "record_id": fields.get("warc-record-id"),
                "record_type": fields.get("warc-type"),
                "target_uri": fields.get("warc-target-uri"),
            }
            archive.write(member)
            index.write(f"{json.dumps(entry)}\n".encode())
            n_records, offset = n_records + 1, offset + len(member)
    except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
        return n_records, f"record {n_records + 1}: {error}"
    return n_records, None


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next record's header, including its terminating blank line. Return empty bytes at EOF."""
    line = stream.readline(_MAX_HEADER_BYTES)
    while line.isspace():
        line = stream.readline(_MAX_HEADER_BYTES)
    if line and not line.startswith(b"WARC/"):
        raise ValueError("it does not start with a WARC version")
    header = bytearray(line)
    while line.strip(b"\r\n"):
        line = stream.readline(_MAX_HEADER_BYTES)
        header += line
        if not line or len(header) > _MAX_HEADER_BYTES:
            raise ValueError("its header does not end")
    return bytes(header)


def _compress_record(
    header: bytes, stream: BinaryIO, content_length: int, level: int
) -> tuple[bytes, int]:
    """Return the record as a gzip member, along with its uncompressed size.

    The content block is read by length because it may contain arbitrary bytes.
    """
    if content_length < 0:
        raise ValueError("it has no Content-Length")
    compressor = zlib.compressobj(level, wbits=_GZIP_FORMAT)
    parts = [compressor.compress(header)]
    for bytes_read in range(0, content_length, _CHUNK_BYTES):
        if not (chunk := stream.read(min(_CHUNK_BYTES, content_length - bytes_read))):
            break
        parts.append(compressor.compress(chunk))
    if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise ValueError("it does not end where its Content-Length says")
    parts += [compressor.compress(_BLANK_LINE), compressor.flush()]
    return b"".join(parts), len(header) + content_length + len(_BLANK_LINE)


def _parse_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after a header's first line, unfolding continuation lines that start with whitespace."""
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    lines = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {
        name.strip().lower(): value.strip(" \t\r")
        for name, colon, value in lines
        if colon
    }


def _read_members(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        for start, end in slice_bounds(batch["size"].to_numpy()):
            records = []
            for name, entries in groupby(
                batch[start:end].to_pylist(), key=lambda entry: entry["archive"]
            ):
                fs, path = _resolve_uri(f"{folder}/{name}")
                with fs.open_input_file(path) as archive:
                    for entry in entries:
                        record = zlib.decompress(
                            archive.read_at(entry["length"], entry["offset"]),
                            _GZIP_FORMAT,
                        )
                        records.append((name, entry["offset"], *_parse_record(record)))
            yield [list(column) for column in zip(*records)]


def _parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    header = _read_header(io.BytesIO(record))
    fields = _parse_fields(header)
    block = record[len(header) : -len(_BLANK_LINE)]
    if not fields.get("content-type", "").startswith("application/http"):
        return fields, {}, block
    http_header, _, payload = block.partition(_BLANK_LINE)
    return fields, _parse_fields(http_header), payload
