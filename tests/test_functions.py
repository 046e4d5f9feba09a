"""Test column expressions against hand-calculated values and Python's date and decimal arithmetic."""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from peakledger.functions import accounts, dates, numbers, text
from peakledger.functions.documents import parse_body
from tests.support import values


def assert_column_cases(spark, column_fn, cases, data_type="string"):
    input_df = spark.createDataFrame(
        [(value,) for value in cases], f"value {data_type}"
    )
    assert dict(zip(cases, values(input_df, column_fn("value")), strict=True)) == cases


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_mode(request, settings):
    settings({"spark.sql.ansi.enabled": request.param})


def test_trimming_removes_ascii_and_unicode_whitespace(spark):
    assert_column_cases(
        spark,
        text.trimmed,
        {"\t a b\r\n": "a b", "\u00a0a\u3000": "a", " ": "", None: None},
    )


def test_missing_tokens_must_match_exactly(spark):
    assert_column_cases(
        spark,
        text.missing_to_null,
        {"": None, "N/A": None, "None": None, " NA": " NA", "none": "none", None: None},
    )


def test_parses_yes_no_as_boolean(spark):
    assert_column_cases(
        spark,
        text.yes_no,
        {
            " YES ": True,
            "1": True,
            "False": False,
            "0": False,
            "y": None,
            "t": None,
            None: None,
        },
    )


def test_normalizes_statuses(spark):
    cases = {
        "Enrolled": "active",
        " SUSPENDED\t": "inactive",
        "Waitlist": "waitlist",
        None: None,
    }
    assert_column_cases(spark, text.standard_status, cases)


def test_regex_match_rejects_trailing_newline(spark):
    assert_column_cases(
        spark,
        lambda value: text.matches(value, r"\d+"),
        {"12": True, "12\n": False, "\u0661\u0662": False},
    )


def test_zero_padding_leaves_long_and_non_numeric_values_unchanged(spark):
    cases = {
        "123": "0000123",
        "123456789": "123456789",
        "12A": "12A",
        "": "",
        None: None,
    }
    assert_column_cases(spark, lambda value: accounts.zero_pad_account(value, 7), cases)


def test_cleans_account_ids_for_exact_matching(spark):
    assert_column_cases(
        spark,
        accounts.exact_account,
        {" 0123.0\t": "0123", "1.02.0": "12", ".0": None, " ": None, None: None},
    )


def test_parses_portal_dates(spark, either_mode):
    valid = dict.fromkeys(["2024-03-07", "03/07/2024", " 3/7/2024 "], date(2024, 3, 7))
    invalid = [
        "",
        "02/30/2024",
        "13/01/2024",
        "2024-3-7",
        "3/7/24",
        "2024-03-07T00",
        "0000-01-01",
        "soon",
        None,
    ]
    assert_column_cases(spark, dates.portal_date, valid | dict.fromkeys(invalid))


def test_parses_utc_dates(spark, either_mode):
    valid = {
        "2024-03-01": date(2024, 3, 1),
        "2024-03-01 23:59:59": date(2024, 3, 1),
        " 2024-03-01T23:59:59Z": date(2024, 3, 1),
        "2024-03-01T22:00:00-05:00": date(2024, 3, 2),
        "2024-03-01T23:45:00-00:30": date(2024, 3, 2),
        "2024-03-01T02:00:00+02:30": date(2024, 2, 29),
    }
    invalid = [
        "2024-02-30",
        "2024-03-01T24:00:00",
        "2024-03-01T10:00",
        "2024-03-01T10:00:00+25:00",
        "",
        None,
    ]
    assert_column_cases(spark, dates.utc_date, valid | dict.fromkeys(invalid))


def test_parses_wall_clock_times(spark, either_mode):
    invalid = [
        "2024-03-10T02:30:00",
        "2024-03-10 2:30:00",
        "2024-03-10 02:30:60",
        " 2024-03-10 02:30:00",
        None,
    ]
    assert_column_cases(
        spark,
        dates.wall_clock,
        {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)} | dict.fromkeys(invalid),
    )


def test_converts_epoch_seconds_to_timestamps(spark, either_mode):
    cases = {
        1_710_037_800: datetime(2024, 3, 10, 2, 30),
        -1: datetime(1969, 12, 31, 23, 59, 59),
    }
    assert_column_cases(
        spark,
        dates.from_epoch_seconds,
        cases | dict.fromkeys([1_710_037_800_000, 2**63 - 1, None]),
        "bigint",
    )


@pytest.mark.parametrize("zone", ["America/New_York", "Europe/Berlin"])
def test_local_to_utc_over_a_whole_year(spark, zone):
    def expected_utc(local_ts):
        utc_fold_0, utc_fold_1 = (
            local_ts.replace(tzinfo=ZoneInfo(zone), fold=fold).astimezone(UTC)
            for fold in (0, 1)
        )
        return utc_fold_0.replace(tzinfo=None) if utc_fold_0 == utc_fold_1 else None

    times = (
        datetime(2024, 1, 1) + timedelta(minutes=30 * step) for step in range(366 * 48)
    )
    cases = {time: expected_utc(time) for time in times}
    assert list(cases.values()).count(None) == 4
    assert_column_cases(
        spark,
        lambda value: dates.local_to_utc(value, F.lit(zone)),
        cases,
        "timestamp_ntz",
    )


def test_week_label_and_start_over_many_years(spark):
    days = [date(2017, 1, 1) + timedelta(offset) for offset in range(4000)]
    assert_column_cases(
        spark, dates.week_label, {day: f"{day:%Y-W%W}" for day in days}, "date"
    )
    assert_column_cases(
        spark,
        dates.week_start,
        {day: day - timedelta(day.weekday()) for day in days},
        "date",
    )


def test_slot_labels_round_trip(spark):
    labels = {minute: f"{minute // 60:02d}:{minute % 60:02d}" for minute in range(1440)}
    assert_column_cases(spark, dates.slot_label, labels, "int")
    assert_column_cases(
        spark, dates.slot_minute, {label: minute for minute, label in labels.items()}
    )


def test_parses_decimal_numbers(spark, either_mode):
    invalid = ["1,5", "1d", "NaN", "Infinity", "1e999", "0x10", ".", "", None]
    assert_column_cases(
        spark,
        numbers.decimal_number,
        {"1.5": 1.5, "-.5e1": -5.0, "+2.": 2.0} | dict.fromkeys(invalid),
    )


@pytest.mark.parametrize("offset", [0, 123_456_789])
def test_rounding_matches_decimal_arithmetic(spark, offset):
    amounts = [
        Decimal(thousandths) / 1000 + offset for thousandths in range(-5000, 5000)
    ]
    cases = {
        float(amount): float(amount.quantize(Decimal("0.01"), ROUND_HALF_UP))
        for amount in amounts
    }
    assert_column_cases(
        spark, lambda value: numbers.round_half_up(value, 2), cases, "double"
    )


def test_rounding_does_not_return_negative_zero(spark):
    assert (
        str(values(spark.range(1), numbers.round_half_up(F.lit(-0.001), 2))[0]) == "0.0"
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_exact_sum_matches_decimal_sum(spark, partitions):
    rng = random.Random(partitions)
    amounts = [Decimal(rng.randrange(10**7)) / 10**5 for _ in range(20_000)]
    amounts += [-amount for amount in amounts[1:]]
    df = spark.createDataFrame(
        [(float(amount),) for amount in amounts] + [(None,)], "kwh double"
    )
    [total] = values(df.repartition(partitions), numbers.exact_sum("kwh"))
    assert total == pytest.approx(float(amounts[0]), abs=1e-13)


def test_parses_only_well_formed_json(spark, either_mode):
    # The malformed payloads are synthetic.
    valid_json = '{"days": [{"n": 1}]}'
    malformed = [
        valid_json[:-1],
        f"{valid_json} x",
        valid_json.replace('"', "'"),
        valid_json.replace("1", "NaN"),
        "",
        None,
    ]
    valid = {
        ' {"days": [{"n": 1, "extra": {}}]}\n': [1],
        '{"days": [{"n": "many"}, 7, null, {"n": 2}]}': [None, None, None, 2],
        '{"days": []}': [],
        '{"days": 3}': None,
        '[{"days": [{"n": 1}]}]': None,
    }
    schema = StructType.fromDDL("days array<struct<n int>>")
    assert_column_cases(
        spark,
        lambda body: parse_body(body, schema)["days"]["n"],
        valid | dict.fromkeys(malformed),
    )
