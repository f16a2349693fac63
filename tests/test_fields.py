"""Tests for parsing and formatting individual fields. All names and addresses are synthetic."""

import random
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from functools import partial
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.support import evaluate
from tillbook.functions import dates, money, names, statuses, text


def assert_cases(spark, column_fn, cases: dict, data_type: str = "string") -> None:
    assert (
        dict(zip(cases, evaluate(spark, column_fn(F.col("x")), cases, data_type)))
        == cases
    )


def test_is_missing_matches_null_markers_exactly(spark):
    cases = {
        None: True,
        "": True,
        "N/A": True,
        "#N/A N/A": True,
        " NA": False,
        "none": False,
    }
    assert_cases(spark, text.is_missing, cases)


def test_strip_matches_python_str_strip(spark):
    characters = [chr(code) for code in range(0x3100)]
    inputs = (
        [f"{c}a b" for c in characters]
        + [f"a b{c}{c}" for c in characters]
        + characters
        + [""]
    )
    assert evaluate(spark, text.strip(F.col("x")), inputs) == [
        value.strip() for value in inputs
    ]


def test_valid_email_requires_dot_after_last_at_sign(spark):
    cases = {
        "a@b.c": True,
        "a@@b.c": True,
        "@.": True,
        "a.b@c": False,
        "a@b.c@d": False,
    }
    assert_cases(
        spark, text.is_valid_email, cases | {"a.b": False, "": False, None: False}
    )


def test_parse_flag_accepts_only_true_as_truthy(spark):
    cases = {"True": True, "true": True, "yes": False, "1": False, None: False}
    assert_cases(spark, text.parse_flag, cases)


@pytest.mark.parametrize(
    "term, cases",
    [
        (" MAR ", {"Dunmarsh": True, "m a r": False, None: False}),
        ("%", {"100% wool": True, "wool": False}),
        ("_", {"a": False}),
        ("\t", {"anything": True, None: True}),
    ],
)
def test_search_terms_are_literal(spark, term, cases):
    assert_cases(spark, lambda value: text.contains_term(term, value), cases)


def test_status_aliases_are_normalized_and_unknown_defaults_to_pending(spark):
    cases = {"done": "completed", " COMPLETE\xa0": "completed", "canceled": "cancelled"}
    cases |= {
        "Refund": "refunded",
        "on hold": "pending",
        "shipped": "pending",
        None: "pending",
    }
    assert_cases(spark, statuses.normalize_status, cases)
    assert_cases(
        spark,
        statuses.known_status,
        {"Processing": "pending", "on  hold": None, "": None},
    )


def test_normalize_status_accepts_custom_aliases(spark):
    aliases = {"completed": ("shipped",)}
    cases = {"Shipped": "completed", "done": "pending"}
    assert_cases(spark, lambda value: statuses.normalize_status(value, aliases), cases)


def test_parse_date_is_day_first_with_slashes_and_month_first_with_dashes(spark):
    expected = date(2025, 3, 1)
    valid_dates = ["2025-03-01", "01/03/2025", "03-01-2025", "1/3/2025", " 2025-3-1\n"]
    invalid_dates = [
        "31/02/2025",
        "1/3/25",
        "2025-03",
        "2025-03-01 10:00",
        "0000-01-01",
        None,
    ]
    cases = dict.fromkeys(valid_dates, expected) | dict.fromkeys(invalid_dates)
    parse_order_date = partial(dates.parse_date, styles=dates.ORDER_DATE_FORMATS)
    parse_signup_date = partial(dates.parse_date, styles=dates.SIGNUP_DATE_FORMATS)
    assert_cases(spark, parse_order_date, cases | {"2025/03/01": None})
    assert_cases(spark, parse_signup_date, cases | {"2025/3/1": expected})
    assert_cases(spark, dates.parse_date, {"2025-03-01": expected, "01/03/2025": None})


def test_parse_date_matches_strptime(spark):
    def parse_with_strptime(value: str) -> date | None:
        for pattern in ("%Y-%m-%d", "%d/%m/%Y", "%m-%d-%Y", "%Y/%m/%d"):
            try:
                return datetime.strptime(value, pattern).date()
            except ValueError:
                pass
        return None

    parts = [
        "0",
        "00",
        "2",
        "02",
        "12",
        "13",
        "29",
        "31",
        "002",
        "0001",
        "1900",
        "2024",
        "9999",
    ]
    separators = ("--", "//", "-/")
    inputs = [
        f"{a}{s}{b}{t}{c}"
        for a, b, c in product(parts, repeat=3)
        for s, t in separators
    ]
    parsed = evaluate(
        spark, dates.parse_date(F.col("x"), dates.SIGNUP_DATE_FORMATS), inputs
    )
    assert parsed == [parse_with_strptime(value) for value in inputs]


def test_month_labels_use_four_digit_years(spark):
    cases = {date(24, 1, 31): "0024-01", date(9999, 12, 1): "9999-12", None: None}
    assert_cases(spark, dates.year_month, cases, "date")
    assert_cases(
        spark,
        lambda date_col: dates.month_label(dates.month_number(date_col)),
        cases,
        "date",
    )


def test_parse_number_rounds_to_four_decimal_places(spark):
    cases = {"7.": "7", " +.5\n": "0.5", "4.199e+01": "41.99", "-0.00005": "-0.0001"}
    cases |= {
        "0e99": "0",
        "1e-999999999": "0",
        "9999999999999999.9999": "9999999999999999.9999",
    }
    assert_cases(
        spark,
        money.parse_number,
        {value: Decimal(number) for value, number in cases.items()},
    )


def test_parse_number_returns_null_for_invalid_or_out_of_range_input(spark):
    inputs = [
        "$5",
        "1,000",
        "12d",
        "inf",
        "NaN",
        "0x10",
        "1e",
        ".",
        "- 1",
        "\xa05",
        "\x015",
        "٣",
    ]
    inputs += ["1e16", "9999999999999999.99995", "1e999999999999", None]
    assert_cases(spark, money.parse_number, dict.fromkeys(inputs))


def test_parse_number_matches_python_decimal(spark):
    def parse_with_decimal(value: str) -> Decimal | None:
        if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", value):
            return None
        number = Decimal(value)
        return (
            number.quantize(Decimal("0.0001"), ROUND_HALF_UP)
            if abs(number) < 10**16
            else None
        )

    rng = random.Random(0)
    inputs = [
        "".join(rng.choices("00145599..e-+ ", k=rng.randrange(8))) for _ in range(8000)
    ]
    assert evaluate(spark, money.parse_number(F.col("x")), inputs) == list(
        map(parse_with_decimal, inputs)
    )


def test_format_dollars_rounds_half_away_from_zero(spark):
    cases = {
        "1234.5": "$1,234.50",
        "-3": "-$3.00",
        "0.125": "$0.13",
        "-0.125": "-$0.13",
    }
    cases |= {"-0.004": "$0.00", "9999999999999999.995": "$10,000,000,000,000,000.00"}
    amounts = {Decimal(value): formatted for value, formatted in cases.items()}
    assert_cases(spark, money.format_dollars, amounts | {None: "$0.00"}, "money")


def test_name_and_email_variants_normalize_to_same_tokens(spark):
    # The names and email addresses are synthetic.
    variants = ["Zoe Dalen", " DALEN, Zoë", 'Zoe "Zo" D\'Alen', "Zoe  Dalen\nc/o Roe"]
    variants.append("Zoe\N{COMBINING DIAERESIS} Dalen")
    assert_cases(
        spark, names.name_words, dict.fromkeys(variants, ["zoe", "dalen"]) | {"-": []}
    )
    suffixes = {"z.dalen84@a.example": "alen84", "zoe_dalen84+shop@b": "alen84"}
    assert_cases(spark, names.mailbox_ending, suffixes | {"zoe@a.example": None})
