"""Test the row-level rules against hand-computed expected values."""

from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException

from starloom.functions import dates, measures, text
from starloom.plans import silver
from starloom.sources.tables import create_literal_df


def evaluate_rules(spark, schema, inputs, *rules):
    """Map each input to its rule results, using scalars for single-column inputs and outputs."""
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    results = create_literal_df(spark, rows, schema).select(*rules).collect()
    return {
        value: tuple(row) if len(rules) > 1 else row[0]
        for value, row in zip(inputs, results)
    }


def test_amount_and_price_repairs_use_raw_values(spark):
    expected = {
        (20, 2, 10): (20, 10),
        (None, 2, 10): (20, 10),
        (0, 2, 10): (20, 10),
        (-20, 2, 10): (20, 10),
        (25, 2, 10): (20, 10),
        (20, 2, None): (20, 10),
        (20, 2, -10): (20, 10),
        (25, 2, None): (25, 12),
        (50, 2, -10): (20, 25),
        (20, 2, 0): (0, 10),
        (None, 2, -10): (20, None),
        (None, 2, None): (None, None),
        (-7, 2, None): (None, -3),
        (20, 0, None): (20, None),
        (20, 0, 10): (0, 10),
        (20, None, 10): (20, 10),
        (1, 50_000, 50_000): (2_500_000_000, 50_000),
        (-(2**31), -1, -(2**31)): (-(2**31), 2**31),
    }
    rules = measures.repair_amount("a", "q", "p"), measures.repair_price("a", "q", "p")
    assert evaluate_rules(spark, "a int, q int, p int", expected, *rules) == expected


def test_measures_are_valid_only_when_positive_and_consistent(spark):
    expected = {
        (20, 2, 10): False,
        (21, 2, 10): True,
        (20, -2, -10): True,
        (0, 0, 10): True,
        (None, 2, 10): True,
        (20, 2, None): True,
        (1, 2**31 - 1, 2**62): True,
    }
    rule = measures.has_invalid_measures("a", "q", "p")
    assert (
        evaluate_rules(spark, "a bigint, q int, p bigint", expected, rule) == expected
    )


def test_parse_int_date_matches_python_dates(spark):
    def to_date_or_none(number):
        try:
            return date(number // 10000, number // 100 % 100, number % 100)
        except ValueError:
            return None

    full_year_inputs = [
        y * 10000 + month_day
        for y in (1000, 2023, 2024, 9999)
        for month_day in range(1400)
    ]
    leap_day_inputs = [year * 10000 + 229 for year in range(1000, 10000)]
    expected = {
        number: to_date_or_none(number) for number in full_year_inputs + leap_day_inputs
    }
    expected |= dict.fromkeys(
        [None, 0, -1, 1234, 9991231, 120240101, -20240101, -(2**31)]
    )
    assert (
        evaluate_rules(spark, "n int", expected, dates.parse_int_date("n")) == expected
    )


@pytest.mark.parametrize("number", [20201301, 20230229, -2024010])
def test_parse_int_date_strict_raises_on_invalid_dates(spark, number):
    with pytest.raises(SparkRuntimeException, match=f"n is no real day: {number}"):
        evaluate_rules(spark, "n int", [number], dates.parse_int_date("n", strict=True))


def test_parse_int_date_strict_returns_null_for_placeholders(spark):
    expected = {0: None, -1: None, 1234: None, None: None, 20200229: date(2020, 2, 29)}
    assert (
        evaluate_rules(spark, "n int", expected, dates.parse_int_date("n", strict=True))
        == expected
    )


def test_null_if_future_nulls_only_dates_after_run_date(spark):
    unchanged_dates = [date(2025, 1, 1), date(1900, 1, 1), None]
    expected = {day: day for day in unchanged_dates} | {date(2025, 1, 2): None}
    rule = dates.null_if_future("d", datetime(2025, 1, 1, 23, 59))
    assert evaluate_rules(spark, "d date", expected, rule) == expected


def test_seconds_between_counts_second_boundaries_crossed(spark):
    def make_timestamp(hour, second, microsecond=0):
        return datetime(2024, 3, 10, hour, 0, second, microsecond)

    expected = {
        (make_timestamp(1, 0, 900_000), make_timestamp(1, 1, 100_000)): 1,
        (make_timestamp(1, 0), make_timestamp(1, 0, 999_999)): 0,
        (make_timestamp(1, 0), make_timestamp(4, 0)): 3 * 3600,
    }
    rule = dates.seconds_between("a", "b")
    assert (
        evaluate_rules(spark, "a timestamp_ntz, b timestamp_ntz", expected, rule)
        == expected
    )


TEXT_CASES = {
    "match key": (
        lambda: text.match_key("t"),
        {"ab ": "AB", " é": " É", "a\t": "A\t", "a\xa0": "A\xa0", "  ": "", None: None},
    ),
    "code": (
        lambda: text.decode_codes("t", silver.MARITAL_STATUSES),
        {
            " s": "Single",
            "M ": "Married",
            "Single": "n/a",
            "\tS": "n/a",
            "": "n/a",
            None: "n/a",
        },
    ),
    "synonym": (
        lambda: text.normalize_synonyms("t", silver.ERP_GENDERS),
        {"female ": "Female", "F": "Female", " MALE": "Male", "x": "n/a", None: "n/a"},
    ),
    "alias": (
        lambda: text.normalize_aliases("t", silver.COUNTRY_ALIASES),
        {
            " de": "Germany",
            "USA": "United States",
            "  ": "n/a",
            None: "n/a",
            " peru ": "peru",
        },
    ),
    "prefix": (
        lambda: text.strip_prefix("t", "NAS"),
        {
            "nasX1": "X1",
            "NASNAS1": "NAS1",
            "XNAS": "XNAS",
            " NAS1": " NAS1",
            "NAS": "",
            None: None,
        },
    ),
    "hyphens": (
        lambda: text.remove_hyphens("t"),
        {"a-b--c ": "abc ", "a–b": "a–b", None: None},
    ),
}


@pytest.mark.parametrize("case", TEXT_CASES)
def test_text_rule(spark, case):
    build_rule, expected = TEXT_CASES[case]
    assert evaluate_rules(spark, "t string", expected, build_rule()) == expected


def test_split_composite_key_splits_after_prefix(spark):
    expected = {"AA-BB-X-1": ("AA_BB", "X-1"), "AB": ("AB", ""), None: (None, None)}
    assert (
        evaluate_rules(spark, "t string", expected, *text.split_composite_key("t", 5))
        == expected
    )


def test_coalesce_known_returns_first_known_value(spark):
    expected = {
        ("Male", "Female"): "Male",
        ("n/a", "Female"): "Female",
        (None, "Female"): "Female",
        ("n/a", None): "n/a",
    }
    rule = text.coalesce_known("crm", "erp")
    assert evaluate_rules(spark, "crm string, erp string", expected, rule) == expected
