"""Test CSV export parsing and type casting. The malformed records are synthetic."""

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortmart.operators.validation import RejectedRowsError
from cohortmart.plans import steps
from cohortmart.sources.csv_export import parse_records
from cohortmart.sources.csv_files import REORDERED_HEADER_REASON, read_export_files
from cohortmart.sources.raw import RawTables
from cohortmart.sources.schemas import EXPERT_EXPORT, EXPERT_RAW, schema
from tests.messy_tables import csv_record, generate_messy_tables
from tests.support import ts, configured, make_df, collect_rows, watching

NARROW_SCHEMA = schema(count="int", note="string", time="timestamp_ntz")


def records(spark, texts):
    return make_df(
        spark, EXPERT_EXPORT, [(n, "a.csv", text) for n, text in enumerate(texts)]
    )


def parse(spark, texts, *columns):
    parsed_df = parse_records(records(spark, texts), NARROW_SCHEMA).orderBy("record_no")
    return dict(
        zip(texts, map(tuple, parsed_df.select(*columns).collect()), strict=True)
    )


def test_parsing_preserves_field_text(spark):
    cases = {
        ",,": (None, None, None),
        '+1,"",': (1, "", None),
        '"-2","a,""b""\r\nc","2026-02-28 23:59:59"': (
            -2,
            'a,"b"\r\nc',
            ts("2026-02-28 23:59:59"),
        ),
        "007, é\\n🙂\t,": (7, " é\\n🙂\t", None),
        ',"ends in \\",': (None, "ends in \\", None),
        ',"""",': (None, '"', None),
        ",null,": (None, "null", None),
    }
    expected = {text: (*values, None) for text, values in cases.items()}
    assert parse(spark, cases, *NARROW_SCHEMA.names, "reason") == expected


def test_malformed_records_have_rejection_reason(spark):
    cases = {
        "broken quoting": [
            '1,"open,',
            '1,"a"b,',
            '1,a"b,',
            '1, "a",',
            "1,a\nb,",
            '1,a,,"',
        ],
        "1 fields instead of 3": [""],
        "2 fields instead of 3": ["1,a"],
        "4 fields instead of 3": ["1,a,,"],
        "invalid count": ["1.5,,", " 1,,", '"",,', "2147483648,,", "NaN,,"],
        "invalid time": [
            ",,2026-02-30 10:00:00",
            ",,2026-02-03",
            ",,2026-02-03T10:00:00",
            ',,""',
        ],
    }
    expected = {text: (reason,) for reason, texts in cases.items() for text in texts}
    assert parse(spark, expected, "reason") == expected


def test_long_fields_are_not_truncated(spark):
    note = 'word, "quoted"\n' * 100_000
    valid_record = '1,"' + note.replace('"', '""') + '",'
    parsed = parse(spark, [valid_record, valid_record[:-2]], "note", "reason")
    assert parsed[valid_record] == (note, None)
    assert parsed[valid_record[:-2]][1] == "broken quoting"


@settings(
    max_examples=10,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.none() | st.text('a ",\r\n\\\0é\N{LINE SEPARATOR}'), min_size=1, max_size=50
    )
)
def test_arbitrary_text_round_trips(spark, agendas):
    texts = [
        csv_record({"agenda": agenda, "reminder_sent": agenda}) for agenda in agendas
    ]
    parsed = parse_records(records(spark, texts)).orderBy("record_no").collect()
    expected = [(agenda, agenda, None) for agenda in agendas]
    assert [(row.agenda, row.reminder_sent, row.reason) for row in parsed] == expected


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_rows_round_trip_through_csv_files(spark, store, tmp_path, line_end):
    rows = generate_messy_tables(seed=3)["expert_raw"]
    header = "\N{ZERO WIDTH NO-BREAK SPACE}" + ",".join(EXPERT_RAW.names)
    export_dir = tmp_path / "expert_export"
    export_dir.mkdir()
    lines = [csv_record(row) for row in rows]
    (export_dir / "a.csv").write_bytes(
        line_end.join([header, *lines[:90], ""]).encode()
    )
    (export_dir / "b.csv").write_bytes(line_end.join(lines[90:]).encode())
    (export_dir / "c.csv").write_bytes(b"")

    for _ in range(2):
        steps.load_expert_export(
            store, RawTables(spark, str(tmp_path))["expert_export"]
        )
        assert collect_rows(store.expert_raw.read()) == collect_rows(
            make_df(spark, EXPERT_RAW, rows)
        )
    assert store.rejected("expert_export").read().isEmpty()


def test_malformed_line_does_not_affect_adjacent_records(
    spark, store, tmp_path, either_plan
):
    first, second, third = (
        csv_record({"id": n, "agenda": "two\nlines"}) for n in (1, 2, 3)
    )
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    (export_dir / "a.csv").write_text(f'{first}\n9,"never closed\n\n{second}\n')
    (export_dir / "b.csv").write_text(f"{third}\n")

    steps.load_expert_export(store, read_export_files(spark, str(export_dir)))
    assert sorted(row.id for row in store.expert_raw.read().collect()) == [1, 2, 3]
    rejected_df = store.rejected("expert_export").read()
    assert rejected_df.collect() == [(2, "a.csv", '9,"never closed', "broken quoting")]
    ordered_rows = (
        read_export_files(spark, str(export_dir)).orderBy("record_no").collect()
    )
    assert [row.record_no for row in ordered_rows] == [1, 2, 3, 4]
    assert [row.csv_text for row in ordered_rows][2:] == [second, third]


def test_split_reads_match_whole_file_reads(spark, tmp_path, either_plan):
    texts = [
        ",".join(EXPERT_RAW.names),
        *(row[2] for row in generate_messy_tables(seed=3)["expert_export"]),
    ]
    rng = random.Random(1)
    for n, line_endings in enumerate([["\n"], ["\r\n"], ["\r"], ["\n", "\r\n", "\r"]]):
        noise = rng.choices(["a", ",", ",", '"', '"', *line_endings], k=20_000)
        lines = [text + rng.choice(line_endings) for text in texts]
        (tmp_path / f"a[{n}].csv").write_bytes("".join(lines).encode())
        (tmp_path / f"b {n}.csv").write_bytes("".join(noise).encode())
    (tmp_path / "a small one.csv").write_text("1\n2")

    with configured(spark, {"spark.sql.files.maxPartitionBytes": "9000"}):
        whole_file_rows, split_rows = (
            read_export_files(spark, str(tmp_path), n).collect() for n in (10**9, 100)
        )
    assert sorted(split_rows) == sorted(whole_file_rows)
    assert sorted(row.record_no for row in split_rows) == list(
        range(1, len(split_rows) + 1)
    )


def test_large_unquoted_files_use_one_row_per_record(spark, tmp_path):
    lines = [f"{n},plain,fields" for n in range(3000)]
    (tmp_path / "a.csv").write_bytes("\n".join(['0,"never closed', *lines]).encode())
    (tmp_path / "b.csv").write_bytes("\r".join(lines).encode())
    max_counts = []

    def record_max_count(df):
        if "texts" in df.columns:
            max_counts.append(df.agg(F.max("count")).toArrow()[0][0].as_py())

    with configured(spark, {"spark.sql.files.maxPartitionBytes": "9000"}), watching(
        record_max_count
    ):
        assert (
            read_export_files(spark, str(tmp_path), whole_file_bytes=1000).count()
            == 6001
        )
    assert max_counts == [1]


def test_rejects_file_with_reordered_columns(spark, store, tmp_path):
    column_swaps = {"student_name": "student_email", "student_email": "student_name"}
    header = ",".join(
        f'"{column_swaps.get(name, name).upper()}"' for name in EXPERT_RAW.names
    )
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    (export_dir / "a.csv").write_text(f"{header}\n{csv_record({'id': 1})}\n")
    (export_dir / "b.csv").write_text(csv_record({"id": 2}))

    export_df = read_export_files(spark, str(export_dir))
    with pytest.raises(RejectedRowsError, match="another order"):
        steps.load_expert_export(store, export_df, strict=True)
    steps.load_expert_export(store, export_df)
    assert collect_rows(store.expert_raw.read(), "id") == {(2,): 1}
    rejected_df = store.rejected("expert_export").read()
    assert collect_rows(rejected_df, "file_name", "reason") == {
        ("a.csv", REORDERED_HEADER_REASON): 2
    }
