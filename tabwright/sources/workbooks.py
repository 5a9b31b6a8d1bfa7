"""Load xlsx workbooks into one DataFrame. Tasks read whole files and extract only the first sheet's values."""

from __future__ import annotations

import io
import math
import posixpath
import string
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_except, expr, inline, lit, size
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHEET_SCHEMA = (
    "header array<string>, rows array<struct<sheet_row: int, cells: array<double>>>"
)
CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    NotImplementedError,
    OSError,
    RuntimeError,
    ValueError,
)


def parse_workbooks(files_df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Replace ``file_bytes`` with the first sheet's ``header`` and its ``rows`` for the requested columns.

    Both are null for an unreadable file. Only numeric cells are read, including cached formula results.
    All-null rows are dropped. For duplicate column names, the first occurrence is used.
    """
    sheet_schema = StructType.fromDDL(SHEET_SCHEMA)
    header_field, rows_field = to_arrow_schema(sheet_schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_row in (
            batch[index : index + 1] for batch in batches for index in range(len(batch))
        ):
            header, rows = _read_sheet(
                file_row["file_bytes"][0].as_py(), columns, rows_field.type
            )
            with_header = file_row.drop_columns("file_bytes").append_column(
                header_field, pa.array([header], header_field.type)
            )
            yield with_header.append_column(rows_field, rows)

    # Unzipping and parsing cost far more than the compressed size suggests, so repartition to use all cores.
    if files_df.rdd.getNumPartitions() < (
        n_cores := files_df.sparkSession.sparkContext.defaultParallelism
    ):
        files_df = files_df.repartition(n_cores, "file_id")
    return files_df.mapInArrow(
        parse_batches, StructType([*files_df.drop("file_bytes").schema, *sheet_schema])
    )


def extract_workbook_records(sheets_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode parsed sheets into ``file_id``, ``sheet_row`` and ``columns``, skipping sheets missing any column."""
    complete_df = sheets_df.where(size(array_except(lit(list(columns)), "header")) == 0)
    cell_exprs = [
        expr(f"cells[{index}]").alias(name) for index, name in enumerate(columns)
    ]
    return complete_df.select("file_id", inline("rows")).select(
        "file_id", "sheet_row", *cell_exprs
    )


def _read_sheet(
    content: bytes | None, columns: Sequence[str], rows_type: pa.DataType
) -> tuple[list | None, pa.Array]:
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as archive:
            sheet_part, shared_strings = _find_first_sheet(archive)
            column_indexes, rows = {}, []
            for row_number, cells in _iter_sheet_rows(archive, sheet_part):
                if row_number == 1:
                    for column_index, cell in cells.items():
                        column_indexes.setdefault(
                            _get_cell_text(cell, shared_strings), column_index
                        )
                    continue
                values = [
                    _number(cells.get(column_indexes.get(name))) for name in columns
                ]
                if any(value is not None for value in values):
                    rows.append((row_number, values))
        return [name for name in column_indexes if name is not None], pa.array(
            [rows], rows_type
        )
    except CORRUPT_WORKBOOK_ERRORS:
        return None, pa.array([None], rows_type)


def _find_first_sheet(archive: zipfile.ZipFile) -> tuple[str, list[str]]:
    """Return the archive path of the first sheet in workbook order, and the shared strings table."""
    workbook_part = _read_relationships(archive, "")["officeDocument"]
    relationships = _read_relationships(archive, workbook_part)
    first_sheet = ElementTree.fromstring(archive.read(workbook_part)).findall(
        "{*}sheets/{*}sheet"
    )[0]
    relationship_id = [
        value for name, value in first_sheet.attrib.items() if name.endswith("}id")
    ][0]
    has_shared_strings = relationships.get("sharedStrings") in archive.namelist()
    string_items = (
        ElementTree.fromstring(archive.read(relationships["sharedStrings"]))
        if has_shared_strings
        else []
    )
    return relationships[relationship_id], [
        _join_text_runs(item) for item in string_items
    ]


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return a package part's relationship targets, keyed by both relationship ID and type."""
    directory, name = posixpath.split(part)
    rels_path = posixpath.join(directory, "_rels", f"{name}.rels")
    relationships = {
        "officeDocument": "xl/workbook.xml",
        "sharedStrings": "xl/sharedStrings.xml",
    }
    for rel in (
        ElementTree.fromstring(archive.read(rels_path))
        if rels_path in archive.namelist()
        else []
    ):
        target = posixpath.normpath(
            posixpath.join(directory, rel.attrib["Target"])
        ).lstrip("/")
        relationships[rel.attrib["Id"]] = relationships[
            rel.get("Type", "").rpartition("/")[2]
        ] = target
    return relationships


def _iter_sheet_rows(archive: zipfile.ZipFile, part: str) -> Iterator[tuple[int, dict]]:
    """Yield each row's number and its cells by column index. Unnumbered rows and cells take the next index."""
    row_number = 0
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == "row":
                row_number, column_index, cells = (
                    int(element.get("r", row_number + 1)),
                    0,
                    {},
                )
                for cell in element:
                    letters = cell.get("r", "").rstrip(string.digits)
                    column_index = (
                        _column_letters_to_index(letters)
                        if letters
                        else column_index + 1
                    )
                    cells[column_index] = cell
                yield row_number, cells
                element.clear()


def _column_letters_to_index(letters: str) -> int:
    column_index = 0
    for letter in letters:
        column_index = 26 * column_index + string.ascii_uppercase.index(letter) + 1
    return column_index


def _join_text_runs(item: ElementTree.Element) -> str:
    return "".join(
        run.text or "" for run in [*item.findall("{*}t"), *item.findall("{*}r/{*}t")]
    )


def _get_cell_text(cell: ElementTree.Element, shared_strings: list[str]) -> str | None:
    if cell.get("t") == "inlineStr":
        return "".join(map(_join_text_runs, cell.findall("{*}is")))
    raw_value = cell.findtext("{*}v")
    return (
        shared_strings[int(raw_value)]
        if raw_value and cell.get("t") == "s"
        else raw_value
    )


def _number(cell: ElementTree.Element | None) -> float | None:
    if cell is None or cell.get("t", "n") != "n":
        return None
    try:
        value = float(cell.findtext(f"{cell.tag[:-1]}v", ""))
    except ValueError:
        return None
    return value if math.isfinite(value) else None
