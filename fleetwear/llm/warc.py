"""Reader and parser for web archives (WARC, ISO 28500), producing one row per record."""

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrays_zip,
    btrim,
    coalesce,
    col,
    decode,
    get,
    greatest,
    inline,
    length,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    substring,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fleetwear.llm.columns import to_column

_MAX_BATCH_BYTES = 8 << 20
_RECORD_SCHEMA = pa.schema(
    {"path": pa.string(), "record": pa.binary(), "damage": pa.string()}
)

_BLANK_LINE = "\r\n\r\n"
_HEADER_VALUE_PATTERN = r"[ \t]*+((?:[^\r\n]*[^\r\n \t])?)"


def read_warc(spark: SparkSession, location: str) -> DataFrame:
    """Read plain or gzipped archives into rows of `path` and raw `record` bytes. Each archive must be under 2 GB.

    A corrupt archive yields its records up to the error, then a row with a null record and the error in `damage`.
    """
    files = spark.read.format("binaryFile").load(location).select("path", "content")
    return files.mapInArrow(_split_archives, from_arrow_schema(_RECORD_SCHEMA))


def get_header_value(headers: Column | str, name: str) -> Column:
    """Return the first value of a header, or null if it is missing or empty. `name` must be lowercase."""
    return nullif(
        get(F.filter(headers, lambda header: lower(header["name"]) == name), 0)[
            "value"
        ],
        lit(""),
    )


def parse_records(records: DataFrame, record_col: Column | str = "record") -> DataFrame:
    """Parse raw record bytes into columns. Missing or malformed fields are null, and other columns are dropped.

    The columns are `record_id`, `record_type`, `url`, `fetched_at`, `profile`, `payload_digest` and `truncated`, then
    the HTTP `status`, the `headers` as ordered name/value pairs, and the raw `payload`.
    """
    # The string cast is zero-copy and `substring_index` searches bytes, so the payload is never decoded.
    text = col("data").cast("string")
    with_offsets = records.select(
        to_column(record_col).cast("binary").alias("data")
    ).select(
        "data",
        octet_length(substring_index(text, _BLANK_LINE, 1)).alias("warc_end"),
        octet_length(substring_index(text, _BLANK_LINE, 2)).alias("http_end"),
    )
    block_start = col("warc_end") + len(_BLANK_LINE)
    is_http = substring("data", block_start + 1, 5) == lit(b"HTTP/")
    http_head = decode(
        substring("data", block_start + 1, col("http_end") - block_start), "ISO-8859-1"
    )
    with_headers = with_offsets.select(
        "data",
        _unfold_headers(
            make_valid_utf8(substring("data", 1, "warc_end").cast("string"))
        ).alias("warc_head"),
        _unfold_headers(when(is_http, http_head)).alias("http_head"),
        block_start.alias("block_start"),
        when(is_http, col("http_end") + len(_BLANK_LINE) - block_start)
        .otherwise(0)
        .alias("http_length"),
    )

    def get_field(name: str) -> Column:
        return regexp_extract("warc_head", rf"\n(?i:{name}):{_HEADER_VALUE_PATTERN}", 1)

    def get_field_or_null(name: str) -> Column:
        return get(array_remove(array(get_field(name)), ""), 0)

    block_length = coalesce(get_field("Content-Length").try_cast("int"), length("data"))
    payload_length = greatest(block_length, "http_length") - col("http_length")
    names, values = (
        regexp_extract_all(
            "http_head", lit(rf"\n([^\s:]*+)[ \t]*:{_HEADER_VALUE_PATTERN}"), group
        )
        for group in (1, 2)
    )
    parsed = struct(
        get_field_or_null("WARC-Record-ID").alias("record_id"),
        lower(get_field_or_null("WARC-Type")).alias("record_type"),
        btrim(get_field_or_null("WARC-Target-URI"), lit("<>")).alias("url"),
        get_field("WARC-Date").try_cast("timestamp").alias("fetched_at"),
        get_field_or_null("WARC-Profile").alias("profile"),
        get_field_or_null("WARC-Payload-Digest").alias("payload_digest"),
        (get_field("WARC-Truncated") != "").alias("truncated"),
        regexp_extract("http_head", r"^HTTP/\S+ +(\d{3})", 1)
        .try_cast("int")
        .alias("status"),
        arrays_zip(names.alias("name"), values.alias("value")).alias("headers"),
        substring(
            "data", col("block_start") + col("http_length") + 1, payload_length
        ).alias("payload"),
    )
    # The generator blocks predicate pushdown. Otherwise filters would re-parse the record for each column they use.
    return with_headers.select(inline(array(parsed)))


def _unfold_headers(header_block: Column) -> Column:
    """Join continuation lines, which start with whitespace, to the preceding header line."""
    return regexp_replace(header_block, "\r\n[ \t]+", " ")


def _split_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            rows, batch_bytes = [], 0
            try:
                for record in _iter_records(content.as_py()):
                    rows.append({"path": path, "record": record})
                    batch_bytes += len(record)
                    if batch_bytes >= _MAX_BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, batch_bytes = [], 0
            except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
                rows.append({"path": path, "damage": str(error)})
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _iter_records(content: bytes) -> Iterator[bytes]:
    stream = (
        gzip.open(io.BytesIO(content))
        if content.startswith(b"\x1f\x8b")
        else io.BytesIO(content)
    )
    header_lines = []
    for line in stream:
        if line.strip():
            header_lines.append(line)
            if not header_lines[0].startswith(b"WARC/"):
                raise ValueError("a record does not begin with a WARC version")
        elif header_lines:
            header = b"".join([*header_lines, line])
            length_match = re.search(
                rb"(?im)^content-length:[ \t]*(\d{1,10})\s", header
            )
            if not length_match or len(
                block := stream.read(int(length_match[1]))
            ) < int(length_match[1]):
                raise ValueError("a record has no length or is cut off")
            yield header + block
            header_lines = []
    if header_lines:
        raise ValueError("a record is cut off in its head")
