"""Read and write WARC archives, with support for revisit records, segmentation and chunked transfer encoding."""

import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import lru_cache, partial
from itertools import groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh128_hexdigest

from pricesift.errors import InputError
from pricesift.llm import warc_records
from pricesift.llm.rows import map_rows, utf8_bytes
from pricesift.llm.warc_records import MalformedRecordError, record_id
from pricesift.operators.ordering import top_n_per_group
from pricesift.operators.skew import salted_join
from pricesift.session import materialize, create_isolated_session, create_small_df

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Row delimiter for reading files. It occurs in every uncompressed record, and about every 64 KiB in gzipped data.
_LINE_SEPARATOR = b"\r\n"
# Bypass Hadoop's decompression of .gz files so that corruption is reported the same way for any file name.
_PASSTHROUGH_CODEC_OPTIONS = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": ".gz",
    # The same setting, under the key used by Spark's shaded Hadoop client.
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": ".gz",
}
# WARC files are not splittable, because a record can only be located from the length of the previous one.
_ONE_TASK_PER_FILE_CONF = {
    "spark.sql.files.maxPartitionBytes": "8t",
    "spark.sql.files.openCostInBytes": "8t",
}
_HEADER_SCHEMA = (
    "file string, record_id string, record_type string, page_id bigint, url string, date string, refers_to string, "
    "content_type string, declared_digest string"
)
_RECORD_SCHEMA = f"{_HEADER_SCHEMA}, payload binary, segments int, problem string"
_SEGMENT_SCHEMA = f"origin string, head struct<{_HEADER_SCHEMA}>, number bigint, total_length bigint, block binary, version string"
_SEGMENT_CACHE_SIZE = 2**14


@dataclass(frozen=True)
class ArchiveLayout:
    """WARC output settings. Blocks over ``segment_bytes`` are segmented, and files roll over at ``records_per_file``.

    Together these bound file size regardless of page size. Payloads under ``min_revisit_bytes`` are not deduplicated.
    """

    segment_bytes: int = 2**14
    records_per_file: int = 2**13
    min_revisit_bytes: int = 100
    compression_level: int = 3

    def __post_init__(self):
        if min(self.segment_bytes, self.records_per_file) < 1:
            raise InputError("Segments and files must not be empty.")


def _deduplicate_payloads(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return one row per page, with a null payload for revisits and a null ``row`` for each digest's original response.

    Each task shuffles only one copy of a payload. Revisits are identified by digest alone.
    """
    payloads_df = pages_df.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        utf8_bytes("html").alias("payload"),
    )
    hashed_df = payloads_df.withColumn("digest", F.sha2("payload", 256))
    is_small = F.length("payload") < min_revisit_bytes
    sort_keys = [F.isnull("page_id"), "page_id", "url"]
    originals_df = top_n_per_group(
        hashed_df.filter(~is_small), ["digest"], sort_keys, 1
    ).drop("place")

    pruned_df = hashed_df.withColumns(
        {
            "payload": F.when(is_small, F.col("payload")),
            "row": F.monotonically_increasing_id(),
        }
    )
    pruned_df = materialize(pruned_df)
    large_df = pruned_df.filter("payload IS NULL")
    first_row = F.min(F.struct(*sort_keys, "row"))["row"].alias("first")
    duplicates_df = materialize(
        large_df.groupBy("digest")
        .agg(F.count("*").alias("count"), first_row)
        .filter("count > 1")
    )
    revisits_df = salted_join(
        duplicates_df, large_df, ["digest"], "inner", duplicates_df.drop("first")
    ).filter("row != first")
    remaining_df = pruned_df.filter("payload IS NOT NULL").unionByName(
        revisits_df.drop("count", "first")
    )
    return originals_df.unionByName(
        remaining_df.hint("rebalance"), allowMissingColumns=True
    )


def _members(
    layout: ArchiveLayout, date: str, captures: Iterable[dict]
) -> Iterator[dict]:
    """Yield one gzip member per record, without the trailing zero byte that the writer adds as its line separator."""
    for capture in captures:
        digest = capture["digest"]
        row_id = capture["row"]
        payload = capture["payload"]
        fields = {
            "WARC-Type": "revisit" if payload is None else "response",
            "WARC-Record-ID": record_id(
                f"{date}/{digest}" if row_id is None else f"{date}/{digest}/{row_id}"
            ),
            "WARC-Date": date,
            "WARC-Target-URI": quote(capture["url"] or "about:blank", safe=punctuation),
            "WARC-Payload-Digest": f"sha256:{digest}",
            "Page-ID": capture["page_id"],
            "Content-Type": "application/http; msgtype=response",
        }
        if payload is None:
            fields |= {
                "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
                "WARC-Refers-To": record_id(f"{date}/{digest}"),
            }
        block = (
            warc_records.HTTP_RESPONSE_HEADER
            if payload is None
            else warc_records.build_http_response(payload)
        )
        for record in warc_records.serialize_segments(
            fields, block, layout.segment_bytes
        ):
            member = zlib.compress(record, layout.compression_level, wbits=31)
            # A member ends with the high byte of its uncompressed size. From 16 MiB, append an empty member to end in zero.
            yield {
                "member": (
                    member + zlib.compress(b"", wbits=31) if member[-1] else member
                )[:-1]
            }


def write_archives(
    pages_df: DataFrame,
    folder: str,
    layout: ArchiveLayout = ArchiveLayout(),
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to WARC files in ``folder``, which must not exist.

    Among duplicate payloads, the row with the smallest ``page_id`` (nulls last) becomes the response and the rest become
    revisits, even if entire rows are duplicated. Null html is written as empty, a missing url as ``about:blank``, and
    the id as the ``Page-ID`` field. An empty input produces a folder with no records. Other columns are ignored.

    Each record is gzipped separately. Files are committed by Spark's text writer, so a failed task leaves no partial
    output on any file system. This is also why the file names end in ``.txt``.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    )
    members_df = map_rows(
        _deduplicate_payloads(pages_df, layout.min_revisit_bytes),
        partial(_members, layout, date),
        "member binary",
    )
    writer = members_df.select(F.col("member").cast("string")).write.option(
        "maxRecordsPerFile", layout.records_per_file
    )
    writer.text(folder, compression="none", lineSep="\0")


def _number(text: str | None) -> int | None:
    try:
        return pa.scalar(int(text), pa.int64()).as_py()
    except (TypeError, ValueError, OverflowError):
        return None


def _parse_header(file: str, fields: dict[str, str]) -> dict:
    return {
        "file": file,
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": _number(fields.get("page-id")),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "refers_to": fields.get("warc-refers-to"),
        "content_type": fields.get("content-type"),
        "declared_digest": fields.get("warc-payload-digest"),
    }


def _parse_content(header: dict, block: bytes) -> dict:
    """Parse a complete record block into its ``payload``, or a ``problem`` if malformed. Revisits have neither."""
    if header["record_type"] == "revisit":
        return {}
    try:
        is_http = (header["content_type"] or "").lower().startswith("application/http")
        payload = warc_records.extract_http_payload(block) if is_http else block
        warc_records.verify_digest(payload, header["declared_digest"])
    except MalformedRecordError as error:
        return {"problem": str(error)}
    return {"payload": payload}


def _pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file's raw bytes as consecutive (``file``, ``size``, ``content``) rows within a single task."""
    reader = create_isolated_session(spark, _ONE_TASK_PER_FILE_CONF).read.options(
        **_PASSTHROUGH_CODEC_OPTIONS
    )
    lines_df = reader.text(
        folder, lineSep=_LINE_SEPARATOR.decode(), recursiveFileLookup=True
    )
    pieces_df = lines_df.select(
        "_metadata.file_path", "_metadata.file_size", F.col("value").cast("binary")
    )
    # The union takes the session of its left side, while the scan keeps the isolated session's config.
    return create_small_df(spark, [], "file string, size bigint, content binary").union(
        pieces_df
    )


def _iter_file_bytes(pieces: Iterable[dict]) -> Iterator[bytes]:
    """Yield a file's bytes with line separators restored. A trailing separator is only detectable from the file size."""
    bytes_read = 0
    for index, piece in enumerate(pieces):
        content = _LINE_SEPARATOR + piece["content"] if index else piece["content"]
        bytes_read += len(content)
        yield content
    if bytes_read != piece["size"]:
        yield _LINE_SEPARATOR


def _read_files(
    pieces: Iterable[dict],
) -> Iterator[tuple[str, Iterator[tuple[dict[str, str], bytes]]]]:
    for file, file_pieces in groupby(pieces, itemgetter("file")):
        yield file, warc_records.read_records(_iter_file_bytes(file_pieces))


def _get_origin_id(fields: dict[str, str]) -> str | None:
    return fields.get("warc-segment-origin-id") or fields.get("warc-record-id")


def _read_unsegmented_records(pieces: Iterable[dict]) -> Iterator[dict]:
    for file, records in _read_files(pieces):
        try:
            for fields, block in records:
                header = _parse_header(file, fields)
                if "warc-segment-number" not in fields:
                    yield {**header, **_parse_content(header, block), "segments": 1}
                elif not _get_origin_id(fields):
                    yield {**header, "problem": "no_origin", "segments": 1}
        except MalformedRecordError as error:
            yield {"file": file, "problem": str(error)}


def _read_segments(pieces: Iterable[dict]) -> Iterator[dict]:
    for file, records in _read_files(pieces):
        try:
            for fields, block in records:
                if "warc-segment-number" in fields and _get_origin_id(fields):
                    yield {
                        "origin": _get_origin_id(fields),
                        "head": _parse_header(file, fields),
                        "number": _number(fields["warc-segment-number"]),
                        "total_length": _number(
                            fields.get("warc-segment-total-length")
                        ),
                        "block": block,
                    }
        except MalformedRecordError:
            # Corrupt files are reported by _read_unsegmented_records.
            continue


def _read_deduplicated_segments(pieces: Iterable[dict]) -> Iterator[dict]:
    """Yield segments with a ``version``, skipping recent duplicates. Two versions prove a conflict, so more are dropped."""
    get_seen_versions = lru_cache(_SEGMENT_CACHE_SIZE)(lambda origin, number: set())
    for segment in _read_segments(pieces):
        seen = get_seen_versions(segment["origin"], segment["number"])
        version = f"{segment['total_length']}/{xxh128_hexdigest(segment['block'])}"
        if len(seen) < 2 and version not in seen:
            seen.add(version)
            yield {**segment, "version": version}


def _joined(records: Iterable[dict]) -> Iterator[dict]:
    for record in records:
        header = record["head"]
        blocks = record["blocks"]
        problem = record["problem"]
        content = (
            {"problem": problem}
            if problem
            else _parse_content(header, b"".join(blocks))
        )
        yield {
            **header,
            **content,
            "record_id": record["origin"],
            "segments": len(blocks),
        }


def _reassemble_segments(segments_df: DataFrame) -> DataFrame:
    """Reassemble records by grouping segments by origin across files, validating segment numbers and total length.

    Only one block is kept per segment number, so a group stays the size of one record even if many share an origin id.
    """
    by_number = segments_df.repartition("origin").groupBy("origin", "number")
    min_version_segment = F.min(
        F.struct("version", "head", "total_length", "block")
    ).alias("chosen")
    grouped_df = (
        by_number.agg(min_version_segment, F.max("version").alias("rival"))
        .groupBy("origin")
        .agg(
            F.min(F.struct("number", "chosen.head"))["head"].alias("head"),
            F.array_sort(
                F.collect_list(
                    F.struct("number", "chosen.total_length", "chosen.block")
                )
            ).alias("parts"),
            F.bool_or(F.col("chosen.version") != F.col("rival")).alias("conflicting"),
        )
    )
    declared_length = F.element_at("parts", -1)["total_length"]
    actual_length = F.aggregate(
        "parts",
        F.lit(0).cast("bigint"),
        lambda acc, part: acc + F.length(part["block"]),
    )
    problem = (
        F.when(F.col("conflicting"), "conflicting_segments")
        .when(
            declared_length.isNull()
            | (F.col("parts.number") != F.sequence(F.lit(1), F.size("parts"))),
            "missing_segment",
        )
        .when(actual_length != declared_length, "wrong_length")
    )
    validated_df = grouped_df.select(
        "origin", "head", F.col("parts.block").alias("blocks"), problem.alias("problem")
    )
    return map_rows(validated_df, _joined, _RECORD_SCHEMA)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the plain or gzipped WARC files in ``folder`` as one row per logical record, with its fields and ``payload``.

    Segments may appear in any file and in any order, and are deduplicated. Only segments are shuffled. An incomplete
    or corrupt record has a null payload and a ``problem``. A corrupt file yields the records before the corruption,
    plus one row that reports the error.

    Each file is streamed record by record in its own task, regardless of size. Gzip compression is detected from the
    magic bytes, not the file name.
    """
    pieces_df = _pieces(spark, folder)
    reassembled_df = _reassemble_segments(
        map_rows(pieces_df, _read_deduplicated_segments, _SEGMENT_SCHEMA)
    )
    return map_rows(pieces_df, _read_unsegmented_records, _RECORD_SCHEMA).unionByName(
        reassembled_df
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` and ``original_page_id`` from its original response, or with null if missing."""
    records = materialize(records)
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    original = F.min(F.struct("page_id", *columns)).alias("original")
    originals_df = (
        records.filter("record_type = 'response'")
        .groupBy(F.col("record_id").alias("refers_to"))
        .agg(original)
    )
    revisits_df = salted_join(
        originals_df, records.filter(is_revisit), ["refers_to"], "right"
    )
    resolved_columns = {name: F.col("original")[name] for name in columns} | {
        "original_page_id": F.col("original.page_id")
    }
    resolved_df = revisits_df.withColumns(resolved_columns).drop("original")
    return records.filter(~is_revisit).unionByName(
        resolved_df, allowMissingColumns=True
    )
