"""Edge-case rows to append to the regular test tables.

All municipalities, files and corrupted values here are synthetic.
"""

from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import make_extract

PLANTED = "Área plantada"
HARVESTED = "Área colhida"
TONNES = "Quantidade produzida"
VALUE = "Valor da produção"
SOY = "Soja (em grão)"

# Just after midnight UTC, when it is still the previous month in Brazil.
NEW_MONTH_TIMESTAMP = datetime(2025, 9, 1, 0, 30, tzinfo=UTC)
EARLIER_TIMESTAMP = datetime(2025, 4, 2, 12, tzinfo=UTC)

RECORDS = [
    ("5100001", "\u3000Alfa\xa0 - MT", PLANTED, "2020", SOY, "10.25"),
    ("5100001.00", "Alfa (MT", HARVESTED, "2.02e3", SOY, "10"),
    ("+5100001", "Alfa\u2009-\tMT)", TONNES, "02020", SOY, "1.005"),
    ("5100001", "Alfa - MT", "Rendimento médio", "2020", SOY, "102"),
    ("5100001", "Zeta - MT - PR", VALUE, "2020", SOY, "X"),
    ("5100001", "\U00010400 - MT", PLANTED, "2021", "\U00010400", "5."),
    ("5100001", "Ａ - MT", HARVESTED, "2021", "\U00010400", "5.35"),
    ("5100001", "Alfa - MT", PLANTED, "2022", "Ａ", ".5e1"),
    ("5100002", " - MT", PLANTED, "2020", " ", "0"),
    ("5100002", "", TONNES, "2020", SOY, "-0.004"),
    ("5100003", None, PLANTED, "2020", SOY, "7"),
    ("5100003", "Gama - MT", PLANTED, "2020", SOY, "8"),
    ("5100003", "Gama - MT", HARVESTED, "2020", SOY, "7.5"),
    ("5100003", None, TONNES, "2021", SOY, "7"),
    ("5100003", "Gama - MT", VALUE, "2021", SOY, "..."),
    ("5100004", 'Del\nta "\\" - MT', PLANTED, "12345", SOY, "9999999999999999.99"),
    ("5100004", "Delta - MT", HARVESTED, "12345", SOY, "-1"),
    ("5100004", "Delta - MT", TONNES, "-5", SOY, "1e-30"),
    ("5100004", "Delta - MT", TONNES, "5", SOY, "3"),
    ("5100004", 'Del\nta "\\" - MT', TONNES, "40000", SOY, "4"),
    ("5100004", "Delta - MT", TONNES, "2020", SOY, "10000000000000000"),
    ("5100004", "Delta - MT", TONNES, "2020", SOY, "١٢"),
    ("5100004", "Delta - MT", TONNES, "3000000000", SOY, "1"),
    ("99999999999999999999", "Épsilon", TONNES, "2020", SOY, "1"),
    ("-5100001", "Épsilon", TONNES, "2020", SOY, "1"),
]

FILES = {
    "odd.json": make_extract(RECORDS),
    "_hidden.json": make_extract([(5100001, "Alfa - MT", TONNES, 2020, SOY, None)]),
    ".a b+%41:é*[1].json": make_extract([("5100009", "Iota", VALUE, "2020", SOY, 12)]),
    "upper.JSON": make_extract(RECORDS[:1]),
    "twice.json": make_extract(RECORDS[:1]) * 2,
    "null_element.json": make_extract(RECORDS[:1])[:-1] + ", null]",
    "no_labels.json": "[{}, {}]",
    "blank.json": " \n",
    "nothing.txt": "",
}


def _make_fact_row(place_offset: int, year_key: int, *amounts) -> tuple:
    return (
        900_000 + place_offset,
        1,
        year_key,
        *(None if x is None else Decimal(str(x)) for x in amounts),
        None,
        None,
    )


ROWS_BY_TABLE = {
    "observations": [
        *(
            ("odd.json", position, *row, NEW_MONTH_TIMESTAMP)
            for position, row in enumerate(RECORDS, start=1)
        ),
        *(
            (
                "late.json",
                64,
                "5100003",
                "Gama - MT",
                HARVESTED,
                "2020",
                SOY,
                "9",
                EARLIER_TIMESTAMP,
            )
            for _ in range(300)
        ),
        *(
            (
                "zz.json",
                position,
                "5100001",
                "Alfa",
                TONNES,
                "2020",
                SOY,
                "2",
                EARLIER_TIMESTAMP,
            )
            for position in range(1, 300)
        ),
    ],
    "raw_extracts": [
        (name, EARLIER_TIMESTAMP if name == "odd.json" else NEW_MONTH_TIMESTAMP, body)
        for name, body in FILES.items()
    ],
    "dim_municipio": [
        (900_001, 5100001, ' Line\r\nbreak, "quoted" \\', "MT", ""),
        (900_002, 5100002, "Twin", "MT", None),
        (900_003, 5100002, "Twin", "GO", "CO"),
        (900_004, 5100003, "Twin", "ZZ", None),
    ],
    "fato_producao": [
        _make_fact_row(1, 1, 800, 799, 0.5, 1),
        _make_fact_row(1, 2, 100_000, 100_000.01, 2.5, None),
        _make_fact_row(1, 3, 0, 0, -0.4, 0),
        _make_fact_row(1, 4, -5, -8, -1, -1),
        _make_fact_row(2, 1, 10, 10, 0, 0),
        _make_fact_row(2, 2, 10, 8, 1, 0),
        _make_fact_row(3, 2, 10, None, None, 5),
        _make_fact_row(3, 4, None, None, None, None),
        _make_fact_row(4, 1, 200_000, None, 0, None),
        _make_fact_row(4, 3, 1, None, None, None),
        _make_fact_row(4, 4, 1, None, 0, None),
    ],
    "stg_dim_municipio": [
        ("900001", " +5100001 ", "\U00010400" * 120, "MT", ""),
        ("900002", "5100002", "x" * 121, "MT", "CO"),
        ("900003", "5100003", "", "", None),
    ],
    "stg_fato_producao": [
        (
            "900001",
            "1",
            "1",
            "1.005",
            "-.005",
            " 7. ",
            "9999999999999999.995",
            "\t1",
            "tRuE",
        ),
        ("900001", "1", "2", "1\n", "١", "+", ".", "1e3", "True\n"),
        ("900002", "1", "1", "1", "1", "1", "1", "0", "False"),
        ("9223372036854775808", "1\t", "1", *[None] * 6),
        *[("900001", "2", "1", "1", "1", "1", "1", "0", "False")] * 300,
    ],
    "control_totals": [
        (5100001, 2021, Decimal("2.55"), date(2024, 1, 1)),
        (5100001, 2021, None, date(2024, 1, 1)),
        (5100001, 2023, Decimal("-1"), date(2024, 1, 1)),
        (5100002, 2020, Decimal("0"), date(2024, 1, 1)),
        (5100002, 2021, Decimal("1"), date(2023, 1, 1)),
        (5100002, 2021, None, date(2024, 1, 1)),
    ],
    "access_grants": [("regional_co", "ZZ"), ("", "MT")],
}


def copy_with_edge_case_rows(source: Path, target: Path) -> str:
    """Copy a folder of Parquet tables, appending the edge-case rows."""
    for path in source.glob("*.parquet"):
        table = pq.read_table(path)
        edge_case_rows = [
            dict(zip(table.column_names, row, strict=True))
            for row in ROWS_BY_TABLE.get(path.stem, [])
        ]
        pq.write_table(
            pa.concat_tables(
                [table, pa.Table.from_pylist(edge_case_rows, table.schema)]
            ),
            target / path.name,
        )
    return str(target)
