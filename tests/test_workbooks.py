import io
import os
import zipfile
from xml.etree import ElementPath

import pytest
from pyspark.sql.types import StructType

from churnlens.sources.workbooks import first_sheet_rows, read_workbook_folder

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def write_workbook(path, rows):
    """A minimal workbook: text cells inline, numbers as they are written, None left out."""
    lines = []
    for r, row in enumerate(rows, 1):
        cells = (
            f'<c r="{chr(65 + c)}{r}" t="inlineStr"><is><t>{v}</t></is></c>' if isinstance(v, str) else f'<c r="{chr(65 + c)}{r}"><v>{v}</v></c>'
            for c, v in enumerate(row) if v is not None
        )
        lines.append(f'<row r="{r}">{"".join(cells)}</row>')
    with zipfile.ZipFile(path, "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="{LINKS}"><sheets><sheet name="s" sheetId="1" r:id="rId1"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="rId1" Type="{LINKS}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        book.writestr("xl/worksheets/sheet1.xml", f'<worksheet {MAIN}><sheetData>{"".join(lines)}</sheetData></worksheet>')


SCHEMA = StructType().add("id", "string").add("n", "long").add("x", "double")


def test_values_stay_exact_beside_empty_cells(spark, scratch_dir):
    write_workbook(os.path.join(scratch_dir, "a.xlsx"), [["n", "id", "x", "more"], [9007199254740993, " a ", 0.1, 1], [None, "na", None], ["7", None, "2.5"]])
    write_workbook(os.path.join(scratch_dir, "b.xlsx"), [["id", "n", "x"], ["b", "5.0", -1]])
    got = sorted((tuple(r) for r in read_workbook_folder(spark, scratch_dir, SCHEMA).collect()), key=str)
    assert got == sorted([(" a ", 9007199254740993, 0.1), ("na", None, None), (None, 7, 2.5), ("b", 5, -1.0)], key=str)


@pytest.mark.parametrize("row, message", [(["a", 3.7, 1], "'3.7' is no bigint"), (["a", "many", 1], "'many' is no bigint"), (["a", 1, "much"], "'much' is no double")])
def test_values_that_do_not_fit_raise(spark, scratch_dir, row, message):
    write_workbook(os.path.join(scratch_dir, "a.xlsx"), [["id", "n", "x"], row])
    with pytest.raises(Exception, match=message):
        read_workbook_folder(spark, scratch_dir, SCHEMA).collect()


def test_a_missing_column_raises(spark, scratch_dir):
    write_workbook(os.path.join(scratch_dir, "a.xlsx"), [["id", "n"], ["a", 1]])
    with pytest.raises(Exception, match="lacks the columns"):
        read_workbook_folder(spark, scratch_dir, SCHEMA).collect()


def test_every_form_of_cell(tmp_path):
    write_workbook(tmp_path / "a.xlsx", [])
    cells = [
        '<c t="s"><v>1</v></c><c><v>2</v></c><c/>',
        '<c r="C2" t="s"><v/></c><c r="A2" t="inlineStr"/><c r="AA2" t="str"><v>x</v></c>',
        '<c r="B3" t="inlineStr"><is><r><t>a </t></r><r><t/></r><r><t>b</t></r></is></c><c r="A3"><f>1+1</f><v></v></c>',
        "",
    ]
    book = io.BytesIO()
    with zipfile.ZipFile(tmp_path / "a.xlsx") as frame, zipfile.ZipFile(book, "w") as out:
        for part in ("xl/workbook.xml", "xl/_rels/workbook.xml.rels"):
            out.writestr(part, frame.read(part))
        out.writestr("xl/sharedStrings.xml", f"<sst {MAIN}><si><t>no</t></si><si><r><t>ye</t></r><r><t>s</t></r></si></sst>")
        out.writestr("xl/worksheets/sheet1.xml", f"<worksheet {MAIN}><sheetData>{''.join(f'<row>{c}</row>' for c in cells)}</sheetData></worksheet>")
    assert first_sheet_rows(book.getvalue()) == [["yes", "2", None], [None] * 26 + ["x"], [None, "a b"], []]


def test_cells_are_found_without_resolving_paths(tmp_path, monkeypatch):
    resolved = []
    resolve = ElementPath.iterfind
    monkeypatch.setattr(ElementPath, "iterfind", lambda *args: resolved.append(args) or resolve(*args))
    write_workbook(tmp_path / "a.xlsx", [["id", "n"]] + [["a", 1]] * 100)
    assert len(first_sheet_rows((tmp_path / "a.xlsx").read_bytes())) == 101
    assert len(resolved) < 10
