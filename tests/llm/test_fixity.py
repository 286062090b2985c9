"""Tests for WARC archives and fixity audits, using synthetic pages and deliberate corruption."""

import gzip
import hashlib
from datetime import datetime
from itertools import accumulate

import pytest

from tallyward.llm.fixity import audit_replica, compare_trees, build_merkle_trees
from tallyward.llm.warc import list_records, build_resource_records, write_archives
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import random_text


def make_warc_record(record_id, num_words=200):
    block = random_text(record_id, num_words).encode()
    header = f"WARC/1.0\r\nWARC-Record-ID: <urn:{record_id}>\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def flip_bit(data, offset):
    return data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :]


def write_files(output_dir, files):
    for name, chunks in files.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes(b"".join(chunks))
    return str(output_dir)


def test_writes_every_page_as_valid_warc_record(spark, tmp_path):
    rows = [(i, f"https://a.example/{i}", random_text(i, 300), "x") for i in range(40)]
    rows += [(None, None, None, None), (50, "a b\r\nc", "é" * 3_000_000, "x"), rows[0]]
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string, record string"
    )
    output_dir = tmp_path / "new folder"
    records_df = build_resource_records(pages_df, datetime(2025, 1, 2))
    archives = write_archives(
        records_df.repartition(2), str(output_dir), archive_bytes=5000
    ).collect()
    assert {row.archive: row.bytes for row in archives} == {
        path.name: path.stat().st_size for path in output_dir.iterdir()
    }

    blocks = []
    for row in list_records(spark, str(output_dir)).collect():
        member = (output_dir / row.archive).read_bytes()[
            row.offset : row.offset + row.length
        ]
        header, _, body = gzip.decompress(member).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        assert row.digest == hashlib.sha256(member).digest()
        assert (fields["WARC-Record-ID"], fields["WARC-Target-URI"]) == (
            row.record_id,
            row.target_uri,
        )
        assert body[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        blocks.append(body[:-4].decode())
    assert sorted(blocks) == sorted(html or "" for _, _, html, _ in rows)
    with pytest.raises(FileExistsError):
        write_archives(records_df, str(output_dir))


@pytest.mark.parametrize("split_bytes", [97, len(make_warc_record(0)), 10**6])
def test_records_are_independent_of_split_size(spark, tmp_path, split_bytes):
    records = [make_warc_record(i) for i in range(8)]
    files = {
        "a.warc": records,
        "deep/b.warc": [b"junk", *records[:1]],
        "ignored.txt": records,
    }
    records_df = list_records(spark, write_files(tmp_path, files), split_bytes)
    offsets = accumulate(map(len, records), initial=0)
    assert collect_sorted_rows(
        records_df, "archive", "offset", "length", "record_id"
    ) == [
        *[
            ("a.warc", next(offsets), len(record), f"<urn:{i}>")
            for i, record in enumerate(records)
        ],
        ("deep/b.warc", 0, 4, None),
        ("deep/b.warc", 4, len(records[0]), "<urn:0>"),
    ]


def test_parses_headers_of_any_length(spark, tmp_path):
    uris = [
        f"https://a.example/{random_text(size, size).replace(' ', '/')}"
        for size in (1, 900, 250_000)
    ]
    records = [
        make_warc_record(i).replace(
            b"\r\n", f"\r\nWARC-Target-URI: {uri}\r\n".encode(), 1
        )
        for i, uri in enumerate(uris)
    ]
    gzipped = [gzip.compress(record, mtime=0) for record in records]
    files = {
        "a.warc": records,
        "b.warc.gz": gzipped,
        "c.warc.gz": [flip_bit(member, -6) for member in gzipped],
    }
    expected = [
        (name, f"<urn:{i}>", uri) for name in files for i, uri in enumerate(uris)
    ]
    records_df = list_records(
        spark, write_files(tmp_path, files | {"cut.warc": [records[1][:5000]]})
    )
    fields = collect_sorted_rows(records_df, "archive", "record_id", "target_uri")
    assert fields == [*expected, ("cut.warc", None, None)]


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_audit_locates_each_type_of_corruption(request, session, tmp_path):
    records = [make_warc_record(i) for i in range(200)]
    gzipped = [gzip.compress(record, mtime=0) for record in records]
    master = {
        "same.warc.gz": gzipped,
        "flip.warc.gz": gzipped,
        "loss.warc": records,
        "swap.warc": records[:3],
        "cut.warc": records[:3],
        "gone.warc": records[:1],
        "emptied.warc": records[:1],
    }
    replica = {
        "same.warc.gz": gzipped,
        "flip.warc.gz": [*gzipped[:150], flip_bit(gzipped[150], 300), *gzipped[151:]],
        "loss.warc": records[:20] + records[21:],
        "swap.warc": [records[1], records[0], records[2]],
        "cut.warc": [records[0], records[1][:100]],
        "new.warc": records[:1],
        "emptied.warc": [],
    }
    archive_dirs = write_files(tmp_path / "master", master), write_files(
        tmp_path / "replica", replica
    )
    findings_df = audit_replica(request.getfixturevalue(session), *archive_dirs)

    def get_offset(chunks, index):
        return sum(map(len, chunks[:index]))

    assert collect_sorted_rows(
        findings_df, "archive", "finding", "offset", "records", "shift", "record_id"
    ) == [
        ("cut.warc", "altered", get_offset(records, 1), 1, None, "<urn:1>"),
        ("cut.warc", "missing", get_offset(records, 2), 1, None, "<urn:2>"),
        ("emptied.warc", "missing", 0, 1, None, "<urn:0>"),
        ("flip.warc.gz", "altered", get_offset(gzipped, 150), 1, None, "<urn:150>"),
        ("gone.warc", "missing", 0, 1, None, "<urn:0>"),
        ("loss.warc", "missing", get_offset(records, 20), 1, None, "<urn:20>"),
        ("loss.warc", "moved", get_offset(records, 21), 179, -len(records[20]), None),
        ("new.warc", "extra", 0, 1, None, "<urn:0>"),
        ("same.warc.gz", "intact", 0, 200, None, None),
        ("swap.warc", "moved", 0, 1, len(records[1]), None),
        ("swap.warc", "moved", len(records[0]), 1, -len(records[0]), None),
    ]


def test_skips_subtrees_with_matching_digests(spark, tmp_path):
    archive_dir = write_files(
        tmp_path / "master", {"a.warc": [make_warc_record(i) for i in range(5)]}
    )
    trees_df = build_merkle_trees(list_records(spark, archive_dir))
    trees_df.filter("level > 0").write.partitionBy("level").parquet(
        str(tmp_path / "manifest")
    )
    internal_nodes_df = spark.read.parquet(str(tmp_path / "manifest"))
    assert collect_sorted_rows(
        compare_trees(internal_nodes_df, trees_df), "finding", "records"
    ) == [("intact", 5)]


def test_empty_input_produces_no_archives_or_findings(spark, tmp_path):
    pages_df = spark.createDataFrame([], "page_id long, url string, html string")
    assert (
        write_archives(
            build_resource_records(pages_df, datetime(2025, 1, 2)), str(tmp_path)
        ).count()
        == 0
    )
    assert audit_replica(spark, str(tmp_path), str(tmp_path / "absent")).count() == 0
