"""Tests for format-preserving pseudonymization. All numbers, addresses and keys are synthetic or published examples."""

import re
from datetime import date, datetime
from ipaddress import IPv4Address
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cropstar.llm import queries
from cropstar.llm.feistel import KeyedPermutation
from cropstar.llm.pseudonyms import pseudonymize, restore, rewrite_text
from cropstar.llm.settings import PSEUDONYM_SECRET
from cropstar.llm.tables import read_table
from tests.llm.support import DOCS_DDL, with_conflicting_columns
from tests.support import make_df, get_executed_plan, collect_sorted_rows

KEY = b"made up for the test"
FORWARD = KeyedPermutation(KEY)
BACKWARD = KeyedPermutation(KEY, step=-1)


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def passes_luhn(text: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


def passes_mod_97(text: str) -> bool:
    return (
        int("".join(str(int(char, 36)) for char in text[4:] + text[:4] if char != " "))
        % 97
        == 1
    )


VALUES = [
    ("card", "4111111111111111", passes_luhn),
    ("card", "5555-5555-5555-4444", passes_luhn),
    ("card", "3782 822463 10005", passes_luhn),
    ("iban", "GB82 WEST 1234 5698 7654 32", passes_mod_97),
    ("iban", "DE89370400440532013000", passes_mod_97),
    ("ssn", "078-05-1120", re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)").match),
    ("phone", "+1 (202) 555-0143", re.compile(r"\+1 \([2-9]\d\d\) [2-9]").match),
    ("phone", "202.555.0143", re.compile("[2-9]").match),
    ("phone", "+44 20 7946 0958", re.compile(r"\+44").match),
    ("ipv4", "192.0.2.44", IPv4Address),
    ("email", "Ana.Lima+7@mail.example.com", re.compile(r".*\.com").fullmatch),
    ("date", "1984-02-29", date.fromisoformat),
    ("date", "25/12/1980", lambda text: datetime.strptime(text, "%d/%m/%Y")),
]


def pseudonym(text: str) -> str:
    return rewrite_text(text, FORWARD)[0]


def format_mask(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


@pytest.mark.parametrize("size", [2, 3, 10, 97, 256, 1000])
def test_permutation_is_invertible_and_has_no_fixed_points(size):
    outputs = [FORWARD.of_index(value, size, "t") for value in range(size)]
    assert (
        sorted(outputs)
        == [BACKWARD.of_index(output, size, "t") for output in outputs]
        == list(range(size))
    )
    assert all(output != value for value, output in enumerate(outputs))


@pytest.mark.parametrize("kind, value, is_valid", VALUES)
def test_pseudonym_is_different_valid_value_with_same_format(kind, value, is_valid):
    for _ in range(30):
        text, spans = rewrite_text(f"é {value}.", FORWARD)
        assert (
            spans == [(kind, 2, 2 + len(value))]
            and rewrite_text(text, BACKWARD)[0] == f"é {value}."
        )
        assert (
            text[2:-1] != value
            and format_mask(text[2:-1]) == format_mask(value)
            and is_valid(text[2:-1])
        )
        value = text[2:-1]
    assert rewrite_text(value, KeyedPermutation(b"another key"))[0] != pseudonym(value)


def test_pseudonyms_are_consistent_across_formats():
    assert extract_digits(pseudonym("4111 1111 1111 1111")) == pseudonym(
        "4111111111111111"
    )
    assert extract_digits(pseudonym("(202) 555-0143")) == pseudonym("+12025550143")[2:]
    assert pseudonym("ANA@EXAMPLE.COM").lower() == pseudonym("ana@example.com")
    date_formats = {
        "2020-03-07": "%Y-%m-%d",
        "7.3.2020": "%d.%m.%Y",
        "03/07/2020": "%m/%d/%Y",
        "March 7, 2020": "%B %d, %Y",
    }
    date_formats["7 Mar 2020"] = "%d %b %Y"
    assert (
        len(
            {
                datetime.strptime(pseudonym(text), fmt)
                for text, fmt in date_formats.items()
            }
        )
        == 1
    )


def test_day_first_date_pseudonyms_match_other_formats():
    date_formats = (
        "%Y-%m-%d",
        "%Y.%m.%d",
        "%d/%m/%Y",
        "%m/%d/%Y",
        "%d-%m-%Y",
        "%d-%b-%Y",
        "%b. %d, %Y",
        "%B %d %Y",
    )
    for input_date in (date(1990, 3, day) for day in range(13, 32)):
        assert (
            len(
                {
                    datetime.strptime(pseudonym(input_date.strftime(fmt)), fmt)
                    for fmt in date_formats
                }
            )
            == 1
        )


def test_month_name_dates_preserve_case_and_ordinal_format():
    text = "March 22nd, 2020"
    for _ in range(40):
        assert pseudonym(text.upper()) == pseudonym(text).upper() != text.upper()
        assert (
            pseudonym(text.lower()) == pseudonym(text).lower()
            and rewrite_text(pseudonym(text), BACKWARD)[0] == text
        )
        text = pseudonym(text)
        assert re.fullmatch(
            r"[A-Z][a-z]+ (?:1\dth|[23]1st|22nd|23rd|[23][04-9]th), \d{4}", text
        )


def test_match_does_not_consume_digits_of_next_value():
    for (_, first, _), (_, second, _) in product(VALUES, repeat=2):
        assert (
            pseudonym(f"{first} {second}") == f"{pseudonym(first)} {pseudonym(second)}"
        )


def test_invalid_values_are_not_pseudonymized():
    text = "4111111111111112, 2021-02-30, 1492-10-12, 256.1.1.1, 1.2.3.4.5, 666-12-3456, DE00370400440532013000"
    assert (
        rewrite_text(
            f"{text}, 0.4111111111111111, x4111111111111111, 123-456-7890, 3.14, a@b",
            FORWARD,
        )[1]
        == []
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.sampled_from(VALUES), max_size=5),
    st.sampled_from([" ", ", ", "\n", " and "]),
)
def test_adjacent_values_are_detected_independently(cases, separator):
    values = [value for _, value, _ in cases]
    assert pseudonym(separator.join(values)) == separator.join(map(pseudonym, values))


def test_handles_edge_case_rows(spark):
    card = "4111111111111111"
    filler = "1 " * 100_000 + "x" * 500_000 + "@ "
    rows = [(None, card), (1, None), (2, ""), (3, card), (3, card), (4, filler + card)]
    result_df = pseudonymize(
        with_conflicting_columns(make_df(spark, DOCS_DDL, rows), "pseudonyms", "spans"),
        KEY,
    )
    assert collect_sorted_rows(result_df, "doc_id", "text") == [
        (doc_id, text and text.replace(card, pseudonym(card))) for doc_id, text in rows
    ]
    assert [
        len(spans)
        for _, spans in collect_sorted_rows(result_df, "doc_id", "pseudonyms")
    ] == [1, 0, 0, 1, 1, 1]
    assert pseudonymize(make_df(spark, DOCS_DDL, []), KEY).isEmpty()
    with pytest.raises(ValueError, match="key"):
        pseudonymize(result_df, b"")


def test_query_pseudonymizes_all_pii_and_session_key_restores_it(spark, tables):
    spark.conf.set(PSEUDONYM_SECRET, KEY.decode())
    try:
        result_df = queries.pseudonymized_documents(spark, tables)
    finally:
        spark.conf.unset(PSEUDONYM_SECRET)
    assert "Exchange" not in get_executed_plan(result_df)
    originals = collect_sorted_rows(
        read_table(spark, tables, "documents"), "doc_id", "text"
    )
    for (_, original), (_, text, count) in zip(
        originals,
        collect_sorted_rows(result_df, "doc_id", "text", "n_pseudonyms"),
        strict=True,
    ):
        pii_values = re.findall(
            r"[\w.]+@[\w.]+\w|\b\d{16}\b|\d{3}\) \d{3}-\d{4}|\b\d+(?:\.\d+){3}",
            original,
        )
        pii_values = [
            value for value in pii_values if not value.isdigit() or passes_luhn(value)
        ]
        assert (
            count == len(pii_values)
            and not any(value in text for value in pii_values)
            and (count or text == original)
        )
    assert collect_sorted_rows(restore(result_df, KEY), "doc_id", "text") == originals
