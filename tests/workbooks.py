"""Builds minimal xlsx files for the tests."""

import io
import zipfile

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def build_workbook(
    sheet_rows: dict[int, list], use_shared_strings: bool = True
) -> bytes:
    """Build an xlsx workbook from a mapping of row numbers to cell values.

    The rows go in the workbook's first sheet, which is stored as sheet2.xml.
    None omits a cell, and a (type, xml) tuple sets its type and raw XML content.
    """
    shared_strings = sorted(
        {
            cell
            for cells in sheet_rows.values()
            for cell in cells
            if isinstance(cell, str)
        }
    )

    def build_cell_xml(row_number, column_index, cell):
        if isinstance(cell, str):
            cell = (
                ("s", f"<v>{shared_strings.index(cell)}</v>")
                if use_shared_strings
                else ("inlineStr", f"<is><t>{cell}</t></is>")
            )
        cell_type, content = (
            cell if isinstance(cell, tuple) else ("n", f"<v>{cell!r}</v>")
        )
        column_letters = (
            chr(64 + column_index // 26) if column_index >= 26 else ""
        ) + chr(65 + column_index % 26)
        return f'<c r="{column_letters}{row_number}" t="{cell_type}">{content}</c>'

    def build_row_xml(row_number, cells):
        cell_elements = [
            build_cell_xml(row_number, column_index, cell)
            for column_index, cell in enumerate(cells)
            if cell is not None
        ]
        return f'<row r="{row_number}">{"".join(cell_elements)}</row>'

    sheets_xml = '<sheet name="data" sheetId="2" r:id="b"/><sheet name="notes" sheetId="1" r:id="a"/>'
    targets = {"a": "worksheets/sheet1.xml", "b": "/xl/worksheets/sheet2.xml"}
    relationships_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NS}/worksheet" Target="{target}"/>'
        for rel_id, target in targets.items()
    )
    shared_strings_xml = "".join(
        f"<si><r><t>{text[:1]}</t></r><r><t>{text[1:]}</t></r></si>"
        for text in shared_strings
    )
    rows_xml = "".join(build_row_xml(*row) for row in sheet_rows.items())
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f"<Relationships>{relationships_xml}</Relationships>",
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings_xml}</sst>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()
