"""Test fixity audits on small synthetic WARC archives with injected corruption."""

import gzip
import hashlib
import io
import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import lit

from cohortmart.llm.fixity import audit_replicas, build_forest, list_replicas
from cohortmart.llm.warc import read_records
from tests.support import multiset, make_df

FOREST_OPTIONS = {"range_bytes": 512, "fanout": 8, "block_ranges": 3}
REPLICA_SCHEMA = "replica string, file string, path string, length bigint"


def record(record_id, size, compressed=False):
    body = random.Random(record_id).randbytes(size)
    header = (
        f"WARC/1.1\r\nWARC-Record-ID: <{record_id}>\r\ncontent-length: {size}\r\n\r\n"
    )
    data = header.encode() + body + b"\r\n\r\n"
    return gzip.compress(data, mtime=0) if compressed else data


def make_archive(compressed):
    """Return the bytes of a synthetic WARC file and its record offsets."""
    records = [
        record(n, size, compressed)
        for n, size in enumerate([0, 100, 9000, *[150] * 30])
    ]
    return b"".join(records), [0, *accumulate(map(len, records))]


def flip_bit(data, offset):
    return data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :]


@pytest.mark.parametrize("packed", [False, True])
@pytest.mark.parametrize("step", [7, 1000, 10**7])
def test_reads_each_record_once_for_any_split_size(packed, step):
    invalid_bytes = (
        b"WARC/1.0\r\nContent-Length: 5\r\n\r\n\x1f\x8b\x08 not a record "
        + gzip.compress(b"no")
    )
    long_record = record(1, 1500 * min(step, 2000), packed)
    parts = [record(0, 0, packed), invalid_bytes, long_record, record(2, 9, packed)]
    data = b"".join(parts) + parts[0][:-1]
    offsets = [0, *accumulate(map(len, parts))]
    file = io.BytesIO(data)
    starts = range(0, len(data), step)
    actual = [
        r
        for start in starts
        for r in read_records(file, start, start + step, len(data), packed)
    ]
    assert actual == [
        (
            offsets[n],
            len(parts[n]),
            hashlib.sha256(parts[n]).digest(),
            f"<{record_id}>",
            None,
        )
        for record_id, n in enumerate([0, 2, 3])
    ]


def build_test_forest(spark, root, replicas):
    for replica, files in replicas.items():
        (root / replica / "crawl 1").mkdir(parents=True)
        for name, data in files.items():
            (root / replica / name).write_bytes(data)
    listing_df = list_replicas(
        spark, {replica: str(root / replica) for replica in replicas}
    )
    edge_cases_df = make_df(
        spark,
        REPLICA_SCHEMA,
        [(None, "x", "/x", 5), ("a", "y", None, 5), ("a", "z", "/z", 0)],
    )
    files_df = listing_df.unionByName(listing_df).unionByName(edge_cases_df)
    return build_forest(
        files_df.withColumns({"node": lit("x"), "block": lit("y")}), **FOREST_OPTIONS
    )


def test_locates_corruption_and_attributes_it_to_minority_replica(spark, tmp_path):
    (uncompressed, offsets), (compressed, compressed_offsets) = make_archive(
        False
    ), make_archive(True)
    intact_files = {
        "p.warc": uncompressed,
        "crawl 1/g.warc.gz": compressed,
        "same.warc": uncompressed,
    }
    intact_files["lost.warc"] = record(7, 5)
    corrupted_b = {
        "p.warc": flip_bit(uncompressed, 5000),
        "crawl 1/g.warc.gz": compressed + record(99, 5, True),
    }
    corrupted_c = {
        "p.warc": uncompressed[:-1],
        "crawl 1/g.warc.gz": flip_bit(compressed, compressed_offsets[5] + 60),
    }
    replicas = {
        "a": intact_files,
        "b": intact_files | corrupted_b,
        "c": {"same.warc": uncompressed} | corrupted_c,
    }
    rows = audit_replicas(build_test_forest(spark, tmp_path, replicas)).collect()

    def get_findings(scope, *columns):
        return multiset(
            [*r[:2], *(r[name] for name in columns)] for r in rows if r.scope == scope
        )

    assert get_findings("record", "offset", "record_id", "verdict") == multiset(
        [
            ("b", "p.warc", offsets[2], "<2>", "altered"),
            ("b", "crawl 1/g.warc.gz", len(compressed), "<99>", "extra"),
            ("c", "p.warc", offsets[32], "<32>", "missing"),
            ("c", "crawl 1/g.warc.gz", compressed_offsets[5], "<5>", "missing"),
            ("c", "lost.warc", 0, "<7>", "missing"),
        ]
    )
    replica_files = [
        (r, name, replicas[r].get(name, b""), intact_files[name])
        for r in replicas
        for name in intact_files
    ]
    assert get_findings("range", "offset") == multiset(
        (replica, name, offset)
        for replica, name, stored, original in replica_files
        for offset in range(0, 20_000, 512)
        if stored[offset : offset + 512] != original[offset : offset + 512]
    )
    assert get_findings("file", "verdict") == multiset(
        (
            replica,
            name,
            "intact" if stored == original else "altered" if stored else "missing",
        )
        for replica, name, stored, original in replica_files
    )


def test_two_replica_mismatch_is_disputed_and_root_digest_ignores_other_files(
    spark, tmp_path
):
    small_files = {"s.warc": record(1, 600)}
    large_files = {"t.warc": make_archive(False)[0]}
    single_file_rows = audit_replicas(
        build_test_forest(spark, tmp_path / "1", {"a": small_files, "b": {}})
    ).collect()
    assert {row.verdict for row in single_file_rows} == {"disputed"}
    multi_file_rows = audit_replicas(
        build_test_forest(spark, tmp_path / "2", {"a": small_files | large_files})
    ).collect()
    assert {(row.scope, row.verdict) for row in multi_file_rows} == {("file", "intact")}
    root_digests = [
        r.digest
        for r in single_file_rows + multi_file_rows
        if r[:3] == ("a", "s.warc", "file")
    ]
    assert len(root_digests) == 2 and len(set(root_digests)) == 1


def test_handles_empty_file_listing(spark):
    assert (
        audit_replicas(build_forest(make_df(spark, REPLICA_SCHEMA, []))).collect() == []
    )
