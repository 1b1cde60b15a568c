import itertools
import math
import sys
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from nightledger.functions import dates, parsing, sphere, text
from tests.messy_sources import EDGE_CASE_DATES, EDGE_CASE_PRICES
from tests.plain_python import read_date, read_price
from tests.support import assert_rows_equal, frame, settings, collect_tuples


def evaluate(spark, dtype, values, *expressions):
    df = (
        frame(spark, f"place int, value {dtype}", enumerate(values))
        .orderBy("place")
        .select(*expressions)
    )
    return [row if len(row) > 1 else row[0] for row in collect_tuples(df)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_price_matches_reference_for_all_short_strings(spark, ansi):
    inputs = [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product("$,.19e-d ", repeat=length)
    ]
    inputs += [*EDGE_CASE_PRICES, "9" * 308, "9" * 309]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, "string", inputs, parsing.parse_price("value")) == [
            read_price(raw) for raw in inputs
        ]


def test_parse_price_known_values(spark):
    cases = {
        "$1,250.00": 1250.0,
        " $80 ": 80.0,
        "-$5": -5.0,
        "0": 0.0,
        "12d": None,
        "$": None,
        "€90": None,
    }
    assert evaluate(spark, "string", cases, parsing.parse_price("value")) == list(
        cases.values()
    )


def test_parse_date_matches_reference_for_two_character_mutations(spark):
    inputs = set(EDGE_CASE_DATES) - {None}
    for i, j in itertools.combinations(range(10), 2):
        for a, b in itertools.product("03-+ T\x7f", repeat=2):
            chars = list("2020-02-29")
            chars[i], chars[j] = a, b
            inputs.add("".join(chars))
    inputs = sorted(inputs)
    assert evaluate(spark, "string", inputs, parsing.parse_date("value")) == [
        read_date(raw) for raw in inputs
    ]


def test_parse_integer_requires_ascii_digits_within_int64_range(spark):
    cases = {
        "+7": 7,
        " -7 ": -7,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "7.0": None,
        "7L": None,
        "٧": None,
    }
    cases |= {"1e3": None, "1 0": None, "1_0": None, "7\0": None, "007": 7}
    assert evaluate(spark, "string", cases, parsing.parse_integer("value")) == list(
        cases.values()
    )


def test_occupied_flag_treats_only_exact_t_as_available(spark):
    assert (
        evaluate(
            spark,
            "string",
            ["t", "f", "T", " t", "", None],
            parsing.occupied_flag("value"),
        )
        == [0] + [1] * 5
    )


def test_missing_values_are_not_malformed(spark):
    values = [*text.MISSING_MARKERS, None, "$5", "na", " NA"]
    malformed_flags = evaluate(
        spark,
        "string",
        values,
        text.is_malformed("value", parsing.parse_price("value")),
    )
    assert malformed_flags == [False] * (len(values) - 2) + [True, True]


def test_normalize_name_trims_unicode_whitespace_and_lowercases(spark):
    assert text.WHITE_SPACE == "".join(
        filter(str.isspace, map(chr, range(sys.maxunicode)))
    )
    names = [
        f"{text.WHITE_SPACE}Old  ÉCLUSE{text.WHITE_SPACE}",
        "İSTANBUL",
        "ΟΔΟΣ",
        " ",
    ]
    assert evaluate(spark, "string", names, text.normalize_name("value")) == [
        name.strip().lower() for name in names
    ]


def test_date_attributes_use_iso_week_and_calendar_year(spark):
    days = [
        date(2019, 12, 30),
        date(2021, 1, 1),
        date(2020, 5, 31),
        date(2020, 6, 1),
        date(2020, 11, 30),
        None,
    ]
    assert evaluate(spark, "date", days, *dates.date_attributes("value")) == [
        (30, 12, 4, 2019, 1, "Winter"),
        (1, 1, 1, 2021, 53, "Winter"),
        (31, 5, 2, 2020, 22, "Spring"),
        (1, 6, 2, 2020, 23, "Summer"),
        (30, 11, 4, 2020, 49, "Fall"),
        (None, None, None, None, None, "Fall"),
    ]


def test_time_buckets_are_consecutive_across_dst_and_epoch(spark):
    timestamps = [datetime(2020, 3, 29, hour, 30) for hour in (1, 2, 3)]
    timestamps += [datetime(1969, 12, 31, 23, 59, 59, 999999), datetime(1970, 1, 1)]
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        bucket = dates.time_bucket(col("value").cast("timestamp_ntz"), dates.HOUR)
        a, b, c, before_epoch, at_epoch = evaluate(
            spark, "string", map(str, timestamps), bucket
        )
    assert (b - a, c - b, at_epoch - before_epoch) == (1, 1, 1)


def test_great_circle_distances(spark):
    point_pairs = [
        (0.0, 0.0, 90.0, 0.0),
        (0.0, 179.5, 0.0, -179.5),
        (10.0, 20.0, -10.0, -160.0),
        (5.0, 5.0, 5.0, 5.0),
    ]
    pairs_df = frame(spark, "a double, b double, c double, d double", point_pairs)
    df = pairs_df.select(sphere.great_circle_m(*map(col, pairs_df.columns)))
    m_per_deg = math.pi * sphere.EARTH_RADIUS_M / 180
    assert [dist for (dist,) in collect_tuples(df)] == pytest.approx(
        [90 * m_per_deg, m_per_deg, 180 * m_per_deg, 0]
    )


def test_parse_date_with_custom_formats_requires_exact_match_and_valid_date(spark):
    cases = {
        "15/06/2020": date(2020, 6, 15),
        "2020-02-29 23:59:59": date(2020, 2, 29),
        "20200615 (é.)": date(2020, 6, 15),
        **dict.fromkeys(
            [
                "2020-06-15",
                "5/06/2020",
                "31/06/2020",
                "15/06/2020\n",
                "15/06/0000",
                "20200615 (éx)",
                None,
            ]
        ),
        **dict.fromkeys(
            [
                "2021-02-29 00:00:00",
                "2020-06-15 24:00:00",
                "2020-06-15 00:60:00",
                "2020-06-15 00:00",
            ]
        ),
    }
    formats = ("dd/MM/yyyy", "yyyy-MM-dd HH:mm:ss", "yyyyMMdd (é.)")
    df = frame(spark, "text string", zip(cases))
    assert_rows_equal(
        df.select("text", parsing.parse_date("text", formats)), cases.items()
    )
    with pytest.raises(ValueError):
        parsing.parse_date("text", ("MM/yyyy",))
