from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from playmart.functions import dates, measures, text


def evaluate(spark, expression, schema, input_rows):
    return [
        row[0]
        for row in spark.createDataFrame(input_rows, schema)
        .select(expression)
        .collect()
    ]


def assert_maps(spark, expression, schema, cases):
    input_rows = [value if isinstance(value, tuple) else (value,) for value in cases]
    assert dict(zip(cases, evaluate(spark, expression, schema, input_rows))) == cases


def test_parse_release_date_accepts_only_full_dates_or_years(spark):
    valid = {
        "2019-06-14": date(2019, 6, 14),
        "1999": date(1999, 1, 1),
        "0001": date(1, 1, 1),
    }
    invalid = [
        "1999-07",
        "2023-02-30",
        "0000",
        "1999\n",
        " 1999",
        "1999-7-1",
        "19999",
        "",
        None,
    ]
    assert_maps(
        spark,
        text.parse_release_date(F.col("t")),
        "t string",
        valid | dict.fromkeys(invalid),
    )


def test_split_comma_separated_trims_only_ascii_spaces_and_drops_empty_items(spark):
    cases = {
        " pop , Rock,,": ["pop", "Rock"],
        "\tfolk,\N{NO-BREAK SPACE}ska": ["\tfolk", "\N{NO-BREAK SPACE}ska"],
        " ": [],
        None: None,
    }
    assert_maps(spark, text.split_comma_separated(F.col("t")), "t string", cases)


@pytest.mark.parametrize(
    ("type_name", "accepted", "refused"),
    [
        (
            "int",
            {"+07": 7, "-2147483648": -(2**31)},
            ["2147483648", "1.0", " 1", "1e3", "", "٣"],
        ),
        ("bigint", {"9223372036854775807": 2**63 - 1}, ["9223372036854775808", "-"]),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024", "2024-02-29 00:00:00"],
        ),
        (
            "timestamp_ntz",
            {"2024-03-10 02:30:00.000001": datetime(2024, 3, 10, 2, 30, 0, 1)},
            [
                "2024-03-10",
                "2024-03-10 24:00:00",
                "2024-03-10 02:30:60",
                "2024-03-10 02:30:00Z",
            ],
        ),
    ],
)
def test_parse_as_requires_strict_format(spark, type_name, accepted, refused):
    assert_maps(
        spark,
        text.parse_as(F.col("t"), type_name),
        "t string",
        accepted | dict.fromkeys(refused),
    )


def test_rounded_mean_rounds_half_away_from_zero(spark):
    just_below_half = (2**31 - 2) * 2**30 + 2**29 - 1
    cases = {
        (5, 2): 3,
        (-5, 2): -3,
        (7, 3): 2,
        (-1, 3): 0,
        (None, 0): None,
        (just_below_half, 2**30): 2**31 - 2,
    }
    assert_maps(
        spark, measures.rounded_mean(F.col("s"), F.col("n")), "s long, n long", cases
    )


def test_is_distinct_from_is_null_safe(spark):
    cases = {(None, None): False, (1, None): True, (1, 1): False, (1, 2): True}
    assert_maps(
        spark, measures.is_distinct_from(F.col("a"), F.col("b")), "a int, b int", cases
    )
    assert_maps(
        spark,
        measures.is_distinct_from(F.struct("a"), F.struct("b")),
        "a int, b int",
        cases,
    )


def test_date_functions_ignore_session_time_zone(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    timestamps_df = spark.range(1).select(
        dates.timestamp_literal(dst_gap_time).alias("t")
    )
    result_df = timestamps_df.select(
        "t",
        dates.date_key("t"),
        dates.truncate_to_week("t"),
        dates.truncate_to_month("t"),
        dates.add_seconds(F.col("t"), -3600),
    )
    expected = (
        dst_gap_time,
        20240310,
        date(2024, 3, 4),
        date(2024, 3, 1),
        datetime(2024, 3, 10, 1, 30),
    )
    assert tuple(result_df.first()) == expected


def test_time_bucket_handles_timestamps_before_and_after_unix_epoch(spark):
    cases = {
        datetime(1970, 1, 1, 0, 29, 59): 0,
        datetime(1970, 1, 2, 0, 30): 49,
        datetime(1969, 12, 31, 23, 59): -1,
    }
    assert_maps(spark, dates.time_bucket("t", 30), "t timestamp_ntz", cases)


def test_leap_day_birthday_falls_on_march_1_in_non_leap_years(spark):
    birth_date = date(2004, 2, 29)
    cases = {
        (birth_date, date(2023, 2, 28)): 18,
        (birth_date, date(2023, 3, 1)): 19,
        (birth_date, date(2024, 2, 29)): 20,
        (birth_date, birth_date): 0,
        (birth_date, date(2004, 2, 28)): None,
    }
    assert_maps(spark, dates.age_in_years("born", "day"), "born date, day date", cases)
