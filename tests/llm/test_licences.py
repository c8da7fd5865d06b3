"""Tests for licence detection using digests of normalised text. The copyright holders are fictional."""

import textwrap
from importlib.resources import files

import pytest

from cropstar.crosscheck import load_sql
from cropstar.llm import queries
from cropstar.llm.licences import (
    find_licences,
    load_known_licences,
    licences_per_document,
)
from tests.llm.support import DOCS_DDL, make_docs, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    make_df,
    get_executed_plan,
    collect_sorted_rows,
)

KNOWN_LICENCES_DDL = "licence string, category string, text string"
BSD, APACHE, APACHE_HEADER = (
    files("cropstar.llm").joinpath("data", "licences", f"{name}.txt").read_text("utf-8")
    for name in ("BSD-3-Clause", "Apache-2.0", "Apache-2.0.notice")
)
REWRAPPED_BSD = textwrap.fill(
    BSD.replace("HOLDER ", "OWNER ").replace(" and ", " & ").replace('"', "“"), 40
).upper()
EXPECTED_MATCHES = {
    BSD: [("BSD-3-Clause", True)],
    f"BSD 3-Clause Licence\r\n\r\nCopyright (c) 2020, Alfa Ltd\r\nAll rights reserved.\r\n{REWRAPPED_BSD}": [
        ("BSD-3-Clause", True)
    ],
    APACHE.replace("[yyyy] [name of copyright owner]", "2021 Beta").replace(
        "http:", "https:"
    ): [("Apache-2.0", True)],
    f"# © 2019 Gama\n{textwrap.indent(textwrap.fill(APACHE_HEADER), '# ')}\n\nimport os": [
        ("Apache-2.0", False)
    ],
    f"/*\n * Copyright 2019 Gama\n *\n{textwrap.indent(APACHE_HEADER, ' * ')} */\nint x;": [
        ("Apache-2.0", False)
    ],
    "// SPDX-License-Identifier: GPL-2.0-only\nint x;": [("GPL-2.0", False)],
    "A poem.\nThis work is licenced under a Creative Commons Attribution 4.0 International Licence.": [
        ("CC-BY-4.0", False)
    ],
    BSD.replace("are permitted", "are not permitted"): [],
    "It was never released under the MIT License.": [],
    "MIT": [],
}


@pytest.mark.parametrize("max_broadcast_digests", [200_000, 0])
def test_only_equivalent_texts_match(spark, max_broadcast_digests):
    actual = find_licences(
        make_docs(spark, EXPECTED_MATCHES),
        load_known_licences(spark),
        max_broadcast_digests,
    )
    expected = [
        (doc_id, *match)
        for doc_id, matches in enumerate(EXPECTED_MATCHES.values())
        for match in matches
    ]
    assert collect_sorted_rows(actual, "doc_id", "licence", "entire") == expected


def test_handles_edge_case_rows_and_selects_most_restrictive_category(spark):
    dual_licensed = "Released under the MIT License.\nLicensed under CC BY-NC 4.0.\nReleased under the MIT License."
    rows = [
        (None, "License: ISC"),
        (1, None),
        (2, ""),
        (3, "© 2020 Alfa\n---"),
        (4, dual_licensed),
        (4, dual_licensed),
    ]
    rows += [
        (5, "".join(f"line {n}\n" for n in range(100_000)) + "All rights reserved.")
    ]
    docs = with_conflicting_columns(
        make_df(spark, DOCS_DDL, rows),
        "digest",
        "licence",
        "category",
        "unit",
        "found_id",
    )
    assert collect_sorted_rows(
        licences_per_document(docs, find_licences(docs, load_known_licences(spark)))
    ) == [
        (None, ["ISC"], "permissive", True),
        *((doc_id, [], None, False) for doc_id in (1, 2, 3)),
        *[(4, ["CC-BY-NC-4.0", "MIT"], "non-commercial", False)] * 2,
        (5, ["All-Rights-Reserved"], "proprietary", False),
    ]


def test_handles_custom_catalogue_and_empty_inputs(spark):
    rows = [
        ("A", "permissive", "Do as you like"),
        ("B", "house rule", "do as you like!"),
        ("C", None, None),
        ("D", None, ""),
    ]
    known_licences = make_df(spark, KNOWN_LICENCES_DDL, rows)
    docs = make_docs(spark, ["DO AS YOU\nLIKE", "", None])
    assert collect_sorted_rows(
        licences_per_document(docs, find_licences(docs, known_licences))
    ) == [
        (0, ["A", "B"], "house rule", True),
        (1, [], None, False),
        (2, [], None, False),
    ]
    assert (
        find_licences(docs, known_licences.limit(0)).isEmpty()
        and find_licences(docs.limit(0), known_licences).isEmpty()
    )


def test_query_matches_reference_sql_without_python_udfs(spark, tables, duck):
    result = queries.document_licences(spark, tables)
    assert "BroadcastHashJoin" in get_executed_plan(
        result
    ) and "Python" not in get_executed_plan(result)
    expected = duck.sql(load_sql("llm/literal_licence_lines")).to_arrow_table()
    assert any(expected["licences"].to_pylist())
    assert_same_rows(result.select("doc_id", "licences").toArrow(), expected)
