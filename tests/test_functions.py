"""Test edge cases of the column expressions. The malformed values are synthetic."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from cohortmart.functions import numbers, parsing, periods, terms, text
from cohortmart.settings import Settings
from tests.support import ts, configured, make_df


@pytest.fixture
def check(spark):
    """Return a helper asserting that a function maps each key of `cases` to its value.

    Each key is a single argument or a tuple of arguments.
    """

    def assert_cases(function, types, cases):
        inputs = [key if isinstance(key, tuple) else (key,) for key in cases]
        schema = ", ".join(
            f"c{n} {data_type}" for n, data_type in enumerate(types.split())
        )
        df = make_df(spark, schema, inputs)
        results = df.select(function(*map(col, df.columns))).collect()
        assert dict(zip(cases, (row[0] for row in results))) == cases

    return assert_cases


def test_normalize_email_lowercases_and_trims_only_ascii_spaces(check):
    cases = {" Éa@X ": "éa@x", "a\t": "a\t", "a\xa0": "a\xa0", "  ": "", None: None}
    check(text.normalize_email, "string", cases)


def test_blank_to_null_converts_only_empty_strings(check):
    check(text.blank_to_null, "string", {"": None, " ": " ", "a": "a"})


def test_full_name_skips_nulls_and_concat_key_propagates_them(check):
    check(
        text.full_name,
        "string string",
        {("A", "B"): "A B", (None, "B "): "B", (None, None): ""},
    )
    cases = {(1, "a"): "1:a", (None, "a"): None, (1, None): None}
    check(lambda a, b: text.concat_key(":", a, b), "int string", cases)


def test_school_prefix_matches_whole_word_only(check):
    cases = {
        "METRO Law": True,
        "Metro": False,
        "Metroville U": False,
        " Metro Law": False,
    }
    check(lambda name: text.starts_with_word(name, "Metro"), "string", cases)


def test_parses_and_validates_term_labels(check):
    valid = {
        "2025 Fall": 20253,
        "2026 spring ": 20261,
        "2026 Fall & Summer": 20262,
        "7 fall": 73,
    }
    malformed = dict.fromkeys(
        ["Fall 2025", " 2025 Fall", "20255 Fall", "2025Fall", "٢٠٢٥ Fall"]
    )
    unknown = dict.fromkeys(["2025 Winter", "", None])
    check(terms.term_sort_key, "string", valid | malformed | unknown)
    expected_flags = dict.fromkeys(valid | unknown, False) | dict.fromkeys(
        malformed, True
    )
    check(terms.is_malformed_term, "string", expected_flags)


def test_term_arithmetic(check):
    check(
        terms.term_label, "int", {20253: "2025 Fall", 20261: "2026 Spring", None: None}
    )
    check(
        terms.term_academic_year_start, "int", {20253: 2025, 20261: 2025, 20262: 2025}
    )
    ordinal_diffs = {(20253, 20261): 1, (20261, 20263): 2}
    check(
        lambda a, b: terms.term_ordinal(b) - terms.term_ordinal(a),
        "int int",
        ordinal_diffs,
    )
    term_by_date = {
        date(2026, 5, 31): 20261,
        date(2026, 6, 1): 20262,
        date(2026, 9, 1): 20263,
    }
    check(terms.term_at, "date", term_by_date)


def test_academic_year_starts_on_september_first(check):
    cases = {ts("2025-08-31 23:59:59"): "2024-2025", ts("2025-09-01"): "2025-2026"}
    check(periods.academic_year_label, "timestamp_ntz", cases | {None: None})
    assert {
        time: periods.AcademicYear.containing(time).label for time in cases
    } == cases
    assert Settings(ts("2026-06-30")).year.terms == [
        "2025 Fall",
        "2026 Spring",
        "2026 Summer",
    ]
    assert Settings(ts("2026-09-15")).year.terms == [
        "2026 Fall",
        "2027 Spring",
        "2027 Summer",
    ]


def test_parse_optional_int(check):
    invalid = dict.fromkeys(
        ["", " ", "n/a", "2026.5", "2026\n", "\t2026", "1234567890", "- 1"]
    )
    check(
        parsing.parse_optional_int,
        "string",
        {"2027": 2027, " +7 ": 7, "-1": -1} | invalid,
    )


def test_repair_iso_timestamp(check):
    valid = dict.fromkeys(
        ['2024-02-29"T"09:00:00', "2024-02-29T09:00:00"], ts("2024-02-29 09:00")
    )
    out_of_range = ["2026-02-30T09:00:00", "2026-01-01T24:00:00", "2026-01-01T23:59:60"]
    malformed = [
        "2026-01-01 09:00:00",
        "2026-1-1T9:0:0",
        "0000-01-01T00:00:00",
        "2026",
        "",
    ]
    check(
        parsing.repair_iso_timestamp,
        "string",
        valid | dict.fromkeys(out_of_range + malformed),
    )


def test_duration_minutes_rounds_half_away_from_zero(check):
    minutes_by_end = {
        "09:29:30": 30,
        "09:30:30": 31,
        "09:30:29": 30,
        "08:59:30": -1,
        "09:00:00": 0,
    }
    cases = {
        (ts("2026-01-05 09:00"), ts(f"2026-01-05 {end}")): n
        for end, n in minutes_by_end.items()
    }
    overflow = {(ts("2026-01-05"), ts("9026-01-05")): None}
    check(periods.duration_minutes, "timestamp_ntz timestamp_ntz", cases | overflow)


def test_dst_gap_does_not_shift_wall_clock_times(spark, check):
    gap_time = ts("2026-03-08 02:30")
    with configured(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        hours = {(ts("2026-03-08"), gap_time): 2.5, (gap_time, ts("2026-03-09")): 21.5}
        check(periods.hours_between, "timestamp_ntz timestamp_ntz", hours)
        check(
            periods.shift_days,
            "timestamp_ntz int",
            {(ts("2026-03-07 02:30"), 1): gap_time},
        )
        check(
            periods.shift_minutes,
            "timestamp_ntz int",
            {(ts("2026-03-08"), 150): gap_time},
        )
        check(
            lambda time: time == periods.timestamp_ntz_lit(gap_time),
            "timestamp_ntz",
            {gap_time: True},
        )


def test_ratio_rounds_half_up(check):
    scale = 10**15
    cases = {
        (201, 400): 0.503,
        (1, 3): 0.333,
        (0, 0): None,
        (201 * scale - 1, 400 * scale): 0.502,
    }
    check(numbers.rounded_ratio, "bigint bigint", cases)


@pytest.mark.parametrize(
    "invalid",
    [
        {"as_of": datetime(2026, 1, 1, tzinfo=UTC)},
        {"window_days": 0},
        {"since": ts("2027-01-01")},
    ],
)
def test_rejects_invalid_settings(invalid):
    with pytest.raises(ValueError):
        Settings(**{"as_of": ts("2026-01-01")} | invalid)
