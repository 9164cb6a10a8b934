"""Test lossless WARC round trips and reading of synthetic, deliberately corrupted files."""

import gzip
import random
import zlib
from hashlib import sha256
from itertools import chain

import pytest

from pricesift.llm import queries
from pricesift.llm.warc import (
    ArchiveLayout,
    read_archives,
    resolve_revisits,
    write_archives,
)
from pricesift.llm.warc_records import (
    MalformedRecordError,
    extract_http_payload,
    read_records,
    serialize_record,
    serialize_segments,
)
from pricesift.operators import skew
from pricesift.session import create_small_df
from tests.helpers import get_executed_plan, stored
from tests.llm.samples import (
    sort_rows,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)

SCHEMA = "page_id bigint, url string, html string"
CHUNKED_RESPONSE_HEADER = (
    b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\nServer: test\r\n\r\n"
)


def segments_of(name: str, block: bytes = b"0123456789", **more: str) -> list[bytes]:
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": name,
        "WARC-Date": "2025",
        "WARC-Target-URI": "a:b",
        **more,
    }
    return list(serialize_segments(headers, block, 4))


def test_edge_case_pages_round_trip_losslessly(
    spark, tmp_path, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 10)
    adversarial_html = (
        "﻿\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n0\r\n\r\n\0 🚚" * 9
    )
    # Each case pairs a page with the ID of the original page it should revisit, if any.
    cases = [
        ((1, None, None), None),
        ((2, "", ""), None),
        ((3, "http://a/ä b\r\nWARC-Type: forged", "x" * 99), None),
        ((3, "http://a/", "x" * 99), None),
        ((5, "http://a/", "ü" * 50), 4),
        ((4, "http://a/", "ü" * 50), None),
        ((4, "http://a/", "ü" * 50), 4),
        ((None, "http://a/", "ü" * 50), 4),
        ((None, "http://a/", prose(30_000, 0)), None),
        ((-7, "http://a/", adversarial_html), None),
        *(
            ((page_id, "http://hot/", adversarial_html), -7)
            for page_id in range(100, 160)
        ),
    ]
    pages_df = with_conflicting_columns(
        create_small_df(spark, [page for page, _ in cases], SCHEMA),
        "payload",
        "digest",
        "row",
        "place",
    )
    write_archives(
        pages_df.repartition(3),
        f"{tmp_path}/out",
        ArchiveLayout(segment_bytes=300, records_per_file=100),
    )

    records_df = resolve_revisits(read_archives(spark, f"{tmp_path}/out"))
    assert collect_sorted_tuples(
        records_df.select(
            "page_id", "payload", "record_type", "original_page_id", "problem"
        )
    ) == sort_rows(
        (
            page_id,
            (html or "").encode(),
            "revisit" if original_id else "response",
            original_id,
            None,
        )
        for (page_id, _, html), original_id in cases
    )
    written_headers = [
        headers
        for file in tmp_path.glob("out/part-*")
        for headers, _ in read_records([file.read_bytes()])
    ]
    assert (
        len({headers["warc-record-id"] for headers in written_headers})
        == len(written_headers)
        > 600
    )
    assert max(int(headers["content-length"]) for headers in written_headers) == 300


@pytest.mark.parametrize("size", [10, 2**24])
def test_each_record_is_a_gzip_member(spark, tmp_path, size):
    pages_df = spark.range(1, 3).selectExpr(
        "id AS page_id", "'http://a/' AS url", f"repeat(string(id), {size}) AS html"
    )
    write_archives(pages_df, f"{tmp_path}/out", ArchiveLayout(segment_bytes=2**25))
    archives = [
        content
        for file in tmp_path.glob("out/part-*")
        if (content := file.read_bytes())
    ]
    assert (
        gzip.decompress(b"".join(archives)).count(
            b"WARC/1.1\r\nWARC-Type: response\r\n"
        )
        == 2
    )
    first_member = zlib.decompressobj(31).decompress(archives[0])
    assert first_member.count(b"WARC/1.1") == 1 and first_member.endswith(
        b"\r\n0\r\n\r\n\r\n\r\n"
    )


def test_reassembles_out_of_order_segments_and_flags_invalid_records(spark, tmp_path):
    complete, missing_middle, missing_first, missing_last, wrong_length, conflicting = (
        map(segments_of, "whole gap headless endless short torn".split())
    )
    wrong_digest = segments_of("forged", **{"WARC-Payload-Digest": "sha1:AAAA"})
    wrong_length[-1] = wrong_length[-1].replace(
        b"Total-Length: 10", b"Total-Length: 11"
    )
    invalid_segments = [
        *missing_middle[::2],
        *missing_first[1:],
        *missing_last[:2],
        *wrong_length,
        *conflicting,
        conflicting[1].replace(b"4567", b"7654"),
        *wrong_digest,
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join([complete[2], complete[1], *invalid_segments[::2]])
    )
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(
            map(gzip.compress, [complete[1], complete[0], *invalid_segments[1::2]])
        )
    )
    (tmp_path / "cut.warc").write_bytes(
        serialize_record({"warc-record-id": "\r\n\tfolded"}, b"ok") + complete[0][:-6]
    )
    (tmp_path / "strays.warc").write_bytes(
        b"".join(
            serialize_record({"WARC-Segment-Number": number}, b"x") for number in (1, 2)
        )
    )

    records_df = read_archives(spark, str(tmp_path))
    assert collect_sorted_tuples(
        records_df.select("record_id", "payload", "problem")
    ) == sort_rows(
        [
            ("whole", b"0123456789", None),
            ("folded", b"ok", None),
            *(
                (record_id, None, "missing_segment")
                for record_id in ("gap", "headless", "endless")
            ),
            ("short", None, "wrong_length"),
            ("torn", None, "conflicting_segments"),
            ("forged", None, "wrong_digest"),
            (None, None, "damaged_file"),
            *[(None, None, "no_origin")] * 2,
        ]
    )


def test_skewed_origin_id_keeps_one_block_per_segment_number(spark, tmp_path):
    for file_index in range(4):
        conflicting = (
            segments_of("claimed", b"%05d%05d" % (file_index, i)) for i in range(300)
        )
        file_segments = [
            *segments_of("copied") * 300,
            *segments_of("one per file", b"%010d" % file_index),
            *chain(*conflicting),
        ]
        (tmp_path / f"{file_index}.warc").write_bytes(b"".join(file_segments))
    records_df = read_archives(spark, str(tmp_path)).select(
        "record_id", "payload", "segments", "problem"
    )
    expected_conflicts = [
        (record_id, None, 3, "conflicting_segments")
        for record_id in ("claimed", "one per file")
    ]
    assert collect_sorted_tuples(records_df) == sort_rows(
        [("copied", b"0123456789", 3, None), *expected_conflicts]
    )
    assert get_executed_plan(records_df).count("Exchange hashpartitioning") == 1


def test_streams_files_losslessly_without_splitting_regardless_of_extension(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.sources.binaryFile.maxLength": "1000",
            "spark.sql.files.maxPartitionBytes": "50000",
        }
    )
    rng = random.Random(0)
    payloads = {
        str(i): b"WARC/1.".join(rng.randbytes(size) for size in (i, 0, 3000))
        for i in range(300)
    }
    payloads |= {
        f"line ends {i}": bytes(rng.choices(b"\r\r\r\nx", k=200_000)) for i in range(4)
    }
    records = [
        serialize_record({"WARC-Record-ID": record_id}, payload)
        for record_id, payload in payloads.items()
    ]
    encoders = {
        "a.warc.gz": gzip.compress,
        "zipped.txt": gzip.compress,
        "b.warc": bytes,
        "plain.gz": bytes,
    }
    for index, (filename, encode) in enumerate(encoders.items()):
        (tmp_path / filename).write_bytes(b"".join(map(encode, records[index::4])))
    actual_df = read_archives(spark, str(tmp_path)).select("record_id", "payload")
    assert (
        collect_sorted_tuples(actual_df) == sort_rows(payloads.items())
        and actual_df.sparkSession is spark
    )

    (tmp_path / "cut.warc.gz").write_bytes(b"".join(map(gzip.compress, records))[:-100])
    [(file, problem)] = (
        read_archives(spark, str(tmp_path)).select("file", "problem").dropna().collect()
    )
    assert file.endswith("/cut.warc.gz") and problem == "damaged_file"


@pytest.mark.parametrize(
    ("extension", "size"), [("warc.gz", 3000), ("txt", 3000), ("warc.gz", 2**21)]
)
def test_truncated_archives_yield_same_rows_regardless_of_size_or_extension(
    spark, tmp_path, extension, size
):
    payloads = {str(i): random.Random(i).randbytes(size) for i in range(5)}
    members = [
        gzip.compress(serialize_record({"WARC-Record-ID": record_id}, payload), 1)
        for record_id, payload in payloads.items()
    ]
    (tmp_path / f"late.{extension}").write_bytes(b"".join(members)[:-100])
    (tmp_path / f"early.{extension}").write_bytes(members[0][:11])
    (tmp_path / f"between.{extension}").write_bytes(members[4] + members[0][:11])
    (tmp_path / f"unended.{extension}").write_bytes(
        serialize_record({"WARC-Record-ID": "unended"}, b"")[:-2]
    )
    actual_df = read_archives(spark, str(tmp_path)).select(
        "record_id", "payload", "problem"
    )
    valid_rows = [(record_id, payload, None) for record_id, payload in payloads.items()]
    assert collect_sorted_tuples(actual_df) == sort_rows(
        [*valid_rows, *[(None, None, "damaged_file")] * 4]
    )


def test_chunks_with_extensions_and_trailers():
    body = b"A;name=value\r\n0123\r\n6789\r\n1\r\n!\r\n000\r\nExpires: 0\r\n\r\n"
    assert extract_http_payload(CHUNKED_RESPONSE_HEADER + body) == b"0123\r\n6789!"
    assert (
        extract_http_payload(b"HTTP/1.0 200 OK\n\nTransfer-Encoding: chunked")
        == b"Transfer-Encoding: chunked"
    )


@pytest.mark.parametrize(
    "body",
    [
        b"",
        b"5\r\nabc",
        b"2\r\nabc\r\n0\r\n\r\n",
        b"1\r\na\r\n",
        b"-1\r\n\r\n",
        b"f" * 40 + b"\r\n",
    ],
)
def test_rejects_malformed_chunks(body):
    with pytest.raises(MalformedRecordError, match="bad_chunks"):
        extract_http_payload(CHUNKED_RESPONSE_HEADER + body)


def test_handles_empty_input(spark, tmp_path):
    write_archives(create_small_df(spark, [], SCHEMA), f"{tmp_path}/out")
    assert resolve_revisits(read_archives(spark, f"{tmp_path}/out")).count() == 0


def test_warc_round_trip_query(spark, data):
    payloads = {row["page_id"]: row["html"].encode() for row in stored(data, "pages")}
    expected = [
        (page_id, len(payload), sha256(payload).hexdigest(), "response", None)
        for page_id, payload in payloads.items()
    ]
    actual = queries.warc_round_trip(spark, data).collect()
    assert sort_rows(row[:5] for row in actual) == sort_rows(expected)
    assert max(row.segments for row in actual) > 1
