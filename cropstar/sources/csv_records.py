"""A splittable CSV reader that preserves every field of each record, regardless of the field count.

Spark's CSV source pads or truncates records to fit the schema, and cannot split files with multiline quoted fields.
This reader splits files into chunks at line boundaries and scans each chunk to find its final quote state for both
possible initial states. Chaining these states identifies the boundaries that fall outside quoted fields. The ranges
between those boundaries are then parsed in parallel, once each, so the parsed records never depend on file size.
"""

import re
from collections.abc import Iterator, Mapping
from itertools import pairwise

import pyarrow as pa
from pyarrow import csv
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, coalesce, col, when
from pyspark.sql.pandas.types import from_arrow_schema

from cropstar.session import register_module_by_value
from cropstar.sources.downloads import to_arrow_uri, iter_files

register_module_by_value(__name__)

CHUNK_BYTES = 32 * 1024 * 1024

# An opening quote must start the field. The group captures the closing quote and is empty if the field is unterminated.
_QUOTED_FIELD = re.compile(rb'"(?<![^,\r\n]")(?:[^"]++|"")*+("?)')
_BLANK = re.compile("(?:\ufeff)?[\r\n]*+".encode())
_CHUNK_DDL = "name string, file string, size bigint, start bigint, end bigint"
_LOOKAHEAD_BYTES = 64 * 1024


def _find_line_start(file: pa.NativeFile, position: int, size: int) -> int:
    """Return the offset of the first line starting at or after ``position``, or the file size if there is none."""
    while 0 < position < size:
        if (
            newline_index := file.read_at(_LOOKAHEAD_BYTES, position - 1).find(b"\n")
        ) >= 0:
            return position + newline_index
        position += _LOOKAHEAD_BYTES
    return min(position, size)


def _ends_in_quotes(text: bytes) -> bool:
    return any(not match[1] for match in _QUOTED_FIELD.finditer(text))


def _plan_chunks(
    spark: SparkSession, uri: str, names: list[str], chunk_bytes: int
) -> DataFrame:
    """Return the chunk byte ranges of each ``<name>.csv``, either a single file or a folder of Spark part files."""

    def generate_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, folder = FileSystem.from_uri(uri)
        for name in (
            names[index] for batch in batches for index in batch["id"].to_pylist()
        ):
            table_info = file_system.get_file_info(f"{folder}/{name}.csv")
            for part, size in (
                [("", table_info.size)]
                if table_info.is_file
                else iter_files(file_system, table_info.path)
            ):
                metadata = {
                    "name": name,
                    "file": f"{table_info.path}/{part}".rstrip("/"),
                    "size": size,
                }
                chunks = [
                    metadata | {"start": start, "end": start + chunk_bytes}
                    for start in range(0, size, chunk_bytes)
                ]
                if chunks and part != "_SUCCESS" and not part.endswith(".crc"):
                    yield pa.RecordBatch.from_pylist(chunks)

    return spark.range(len(names), numPartitions=1).mapInArrow(
        generate_chunks, _CHUNK_DDL
    )


def _with_quote_states(chunks: DataFrame, uri: str) -> DataFrame:
    """Align each chunk to line boundaries and add its final quote state for an unquoted and a quoted initial state."""

    def scan_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, _ = FileSystem.from_uri(uri)
        for chunk in (chunk for batch in batches for chunk in batch.to_pylist()):
            with file_system.open_input_file(chunk["file"]) as file:
                start, end = (
                    _find_line_start(file, chunk[bound], chunk["size"])
                    for bound in ("start", "end")
                )
                # Skip reading a file's last chunk, since no later chunk depends on its quote state.
                text = file.read_at(end - start, start) if end < chunk["size"] else b""
            chunk |= {"start": start, "end": end, "blank": bool(_BLANK.fullmatch(text))}
            chunk["ends_in_quotes"] = [
                _ends_in_quotes(text),
                _ends_in_quotes(b'"' + text),
            ]
            yield pa.RecordBatch.from_pylist([chunk])

    return chunks.mapInArrow(
        scan_chunks, f"{_CHUNK_DDL}, blank boolean, ends_in_quotes array<boolean>"
    )


def _merge_chunks_into_record_ranges(chunks: pa.Table) -> pa.Table:
    """Within one file, merge each chunk that starts inside quotes or before the header into the previous chunk."""
    rows = chunks.sort_by([("start", "ascending"), ("end", "ascending")]).to_pylist()
    starts = [0]
    in_quotes = False
    before_header = True
    for chunk in rows:
        starts += [] if in_quotes or before_header else [chunk["start"]]
        in_quotes = chunk.pop("ends_in_quotes")[in_quotes]
        before_header &= chunk.pop("blank")
    bounds = pairwise([*starts, rows[0]["size"]])
    return pa.Table.from_pylist(
        [rows[0] | {"start": start, "end": end} for start, end in bounds if start < end]
    )


def _parse_records(text: bytes, n_fields: int) -> tuple[pa.Table, list[list[str]]]:
    """Parse CSV text, skipping the header, into a table of rows with ``n_fields`` fields and a list of ragged rows."""
    ragged_by_width: dict[int, list[str]] = {}

    def collect_ragged_row(row: csv.InvalidRow) -> str:
        ragged_by_width.setdefault(row.actual_columns, []).append(row.text)
        return "skip"

    columns = list(map(str, range(n_fields)))
    table = csv.read_csv(
        pa.BufferReader(text),
        csv.ReadOptions(
            use_threads=False,
            block_size=len(text) + 1,
            column_names=columns,
            skip_rows_after_names=1,
        ),
        csv.ParseOptions(
            newlines_in_values=True, invalid_row_handler=collect_ragged_row
        ),
        csv.ConvertOptions(column_types=dict.fromkeys(columns, pa.string())),
    )
    ragged_tables = (
        _parse_records("\n".join(["header", *rows]).encode(), width)[0]
        for width, rows in ragged_by_width.items()
    )
    return table, [
        list(record.values())
        for ragged_table in ragged_tables
        for record in ragged_table.to_pylist()
    ]


def get_field(position: int) -> Column:
    """Return the ``parse_tables`` column for the field at ``position``, populated only when the status is ``ok``."""
    return col(f"field_{position}")


def parse_tables(
    spark: SparkSession, folder: str, column_counts: Mapping[str, int]
) -> DataFrame:
    """Parse the UTF-8 tables ``<folder>/<name>.csv`` into (tabela, n_fields, status) rows; see also ``get_field``.

    ``status`` is ``ok``, ``short`` or ``long`` relative to the table's entry in ``column_counts``. Each file's header
    and empty lines are skipped. LF and CRLF line endings may be mixed. Fields are unquoted but not trimmed. Quoted
    commas and line breaks are preserved, backslashes are not escape characters, and invalid bytes become U+FFFD.
    """
    uri = to_arrow_uri(spark, folder)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    fields = [f"field_{position}" for position in range(max(column_counts.values()))]
    schema = pa.schema(
        {"tabela": pa.string(), "ragged": pa.list_(pa.string())}
        | dict.fromkeys(fields, pa.string())
    )

    def pad_to_schema(name: str, records: pa.Table) -> list[pa.RecordBatch]:
        with_table_name = records.append_column("tabela", pa.repeat(name, len(records)))
        return pa.concat_tables(
            [schema.empty_table(), with_table_name], promote_options="default"
        ).to_batches()

    def parse_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, _ = FileSystem.from_uri(uri)
        for split in (split for batch in batches for split in batch.to_pylist()):
            with file_system.open_input_file(split["file"]) as file:
                text = file.read_at(
                    split["end"] - split["start"], split["start"]
                ).decode(errors="replace")
            text = f"header\n{text}" if split["start"] else text.lstrip("\ufeff\r\n")
            if "\n" in text:
                valid_rows, ragged_rows = _parse_records(
                    text.encode(), column_counts[split["name"]]
                )
                yield from pad_to_schema(
                    split["name"],
                    valid_rows.rename_columns(fields[: valid_rows.num_columns]),
                )
                yield from pad_to_schema(
                    split["name"], pa.table({"ragged": ragged_rows})
                )

    chunks = _plan_chunks(spark, uri, list(column_counts), CHUNK_BYTES).repartition(
        n_partitions
    )
    ranges = (
        _with_quote_states(chunks, uri)
        .groupBy("file")
        .applyInArrow(_merge_chunks_into_record_ranges, _CHUNK_DDL)
    )
    records = ranges.repartition(n_partitions).mapInArrow(
        parse_ranges, from_arrow_schema(schema)
    )
    n_expected = coalesce(
        *(
            when(col("tabela") == name, n_expected)
            for name, n_expected in column_counts.items()
        )
    )
    n_fields = coalesce(array_size("ragged"), n_expected)
    status = (
        when(n_fields < n_expected, "short")
        .when(n_fields > n_expected, "long")
        .otherwise("ok")
    )
    return records.withColumns({"n_fields": n_fields, "status": status})


def with_fields_array(parsed: DataFrame) -> DataFrame:
    """Convert ``parse_tables`` output to (tabela, fields, n_fields, status), with all fields in one array column."""
    valid_fields = F.slice(
        array(*(name for name in parsed.columns if name.startswith("field_"))),
        1,
        col("n_fields"),
    )
    return parsed.select(
        "tabela", coalesce("ragged", valid_fields).alias("fields"), "n_fields", "status"
    )
