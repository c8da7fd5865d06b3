"""Tests comparing column expressions with exact arithmetic and plain Python. All invalid values are synthetic."""

import re
from decimal import ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import bround, col

from cropstar.functions import parsing, text
from cropstar.functions.arithmetic import ratio, roundable_ratio
from cropstar.functions.formatting import format_number_br, format_percent
from cropstar.functions.geography import derive_region, derive_state
from tests.support import make_df

batch_settings = settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


@pytest.fixture(scope="module")
def evaluate(spark):
    def evaluate_expression(column_fn, values, value_type="string"):
        df = make_df(spark, f"x {value_type}", [(value,) for value in values])
        return dict(df.select("x", column_fn(col("x"))).collect())

    return evaluate_expression


def parse_decimal(value: str) -> Decimal | None:
    value = value.strip(text.WHITE_SPACE)
    return (
        Decimal(value)
        if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", value)
        else None
    )


name_like = st.from_regex(
    r"[ \xa0aÁ-]{0,4}[ \t]?[-(]?[ \u2009]?[MTé]{0,3}\)?[ \n\xa0]?", fullmatch=True
)
number_like = st.from_regex(
    r"[ \xa0]?[+-]?[0159]{0,12}[.,]?[045]{0,4}([eE][+-]?[0-2]?[0-9])?[\t x]?",
    fullmatch=True,
)


@batch_settings
@given(st.lists(number_like, min_size=150))
def test_number_parsing_matches_exact_arithmetic(evaluate, values):
    amounts = evaluate(parsing.parse_amount, values)
    integers = evaluate(
        lambda column: parsing.parse_whole_number(column, "int"), values
    )
    with localcontext(prec=100):
        for value in values:
            number = parse_decimal(value)
            amount = (
                None
                if number is None
                else number.quantize(Decimal("0.01"), ROUND_HALF_UP)
            )
            assert amounts[value] == (
                amount if amount is not None and abs(amount) < 10**16 else None
            ), value
            is_int32 = (
                number is not None and number % 1 == 0 and -(2**31) <= number < 2**31
            )
            assert integers[value] == (number if is_int32 else None), value


def test_parse_amount_nulls_markers_and_invalid_values_but_keeps_zero(evaluate):
    invalid_values = [
        *parsing.MARKERS,
        None,
        "NaN",
        "inf",
        "1d",
        "1,5",
        "1 000",
        "0x10",
        "１２",
        "1e16",
        "1e99999999999",
    ]
    assert set(evaluate(parsing.parse_amount, invalid_values).values()) == {None}
    assert set(
        evaluate(parsing.parse_amount, ["0", "-0.0", "0e999", "1e-999999999"]).values()
    ) == {0}


def test_parse_whole_number_validates_at_full_precision(evaluate):
    expected = {
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        "2020." + "0" * 60: 2020,
        "2020." + "0" * 60 + "1": None,
        "202000e-2": 2020,
        "1e-40": None,
        "0e-999999999": 0,
    }
    assert (
        evaluate(lambda column: parsing.parse_whole_number(column, "bigint"), expected)
        == expected
    )


@pytest.mark.parametrize(
    "parser, expected",
    [
        (
            parsing.staged_integer,
            {"016": 16, " +16 ": 16, "12.0": None, "\t1": None, "": None},
        ),
        (
            parsing.staged_amount,
            {"1.005": Decimal("1.01"), "0": 0, "": None, "1e3": None, "1" * 17: None},
        ),
        (
            parsing.staged_flag,
            {
                "True": True,
                "fALSE": False,
                " True": None,
                "yes": None,
                "1": None,
                "falſe": None,
            },
        ),
        (
            parsing.staged_date,
            {
                "2021-02-30": None,
                "2021-2-3": None,
                "2021-02-03 ": None,
                "0000-01-01": None,
            },
        ),
    ],
)
def test_staged_text_is_parsed_strictly(evaluate, parser, expected):
    assert evaluate(parser, expected) == expected


@batch_settings
@given(st.lists(name_like, min_size=150))
def test_name_cleaning_fast_paths_match_python_reference(evaluate, names):
    stripped = {
        name: name.strip(text.WHITE_SPACE)
        for name in [*names, "Á\xa0 - MT", " (MT)", "ééé", "a-b (MT)"]
    }
    assert evaluate(text.strip_if_padded, stripped) == stripped
    without_suffix = {
        name: re.sub(r"\s*[-(]\s*[A-Z]{2}\)?\Z", "", stripped_name)
        for name, stripped_name in stripped.items()
    }
    assert evaluate(text.strip_state_suffix, without_suffix) == without_suffix


def test_spelling_variants_normalize_to_same_name(evaluate):
    spellings = ["São João d'Oeste", "SAO JOAO D OESTE", "Sa\u0303o Joa\u0303o-d'Oeste"]
    assert set(evaluate(text.comparable_name, spellings).values()) == {"saojoaodoeste"}


def test_state_and_region_are_derived_from_code(evaluate):
    states = {
        1100015: "RO",
        5399999: "DF",
        3400000: None,
        51: None,
        -5100001: None,
        None: None,
    }
    assert evaluate(derive_state, states, "bigint") == states
    assert evaluate(derive_region, ["SE", "SP", "sp"]) == {
        "SE": "NE",
        "SP": "SE",
        "sp": None,
    }


def test_number_formatting_rounds_half_to_even(evaluate):
    numbers = {
        1234567.5: "1.234.568",
        2.5: "2",
        -0.4: "-0",
        0.0: "0",
        None: "n/d",
        float("inf"): "n/d",
    }
    assert evaluate(format_number_br, numbers, "double") == numbers
    assert evaluate(lambda column: format_number_br(column, 2), [1234.5], "double") == {
        1234.5: "1.234,50"
    }
    assert list(evaluate(format_number_br, [float("nan")], "double").values()) == [
        "n/d"
    ]
    percentages = {
        1200.0: "+1200.0%",
        0.15: "+0.2%",
        0.25: "+0.2%",
        0.0: "+0.0%",
        -0.01: "-0.0%",
        None: "n/d",
    }
    assert (
        evaluate(
            lambda column: format_percent(column, signed=True), percentages, "double"
        )
        == percentages
    )


def test_quotients_round_exactly_near_ties(spark):
    large_divisor = Decimal(8 * 10**20)
    pairs = [
        (sign * (large_divisor / 8 + Decimal(offset)), large_divisor)
        for sign in (1, -1)
        for offset in ("-0.01", "0", "0.01")
    ]
    pairs += [
        (Decimal(n), Decimal(d))
        for n in ("-7", "0", "0.03", "1")
        for d in ("-8", "0.07", "200", "1e15")
    ]
    quotient = roundable_ratio("n", "d")
    result_df = make_df(spark, "n decimal(28,2), d decimal(28,2)", pairs).select(
        "n", "d", quotient, bround(quotient, 2)
    )
    for numerator, denominator, unrounded, rounded in result_df.collect():
        exact = Fraction(numerator) / Fraction(denominator)
        assert rounded == round(exact, 2)
        assert (unrounded < 0) == (exact < 0)


def test_equivalent_ratios_are_equal_and_zero_divisor_returns_null(spark):
    df = make_df(
        spark,
        "n decimal(28,2), d decimal(28,2)",
        [(0.1, 0.3), (0.7, 2.1), (1, 3), (1, 0)],
    )
    assert [row[0] for row in df.select(ratio("n", "d")).collect()] == [
        1 / 3,
        1 / 3,
        1 / 3,
        None,
    ]
    assert df.filter("d = 0").select(roundable_ratio("n", "d")).first()[0] is None
