import datetime as dt
import os
import tempfile
import zipfile

from valuelens.sources.workbooks import (decode_workbooks, discover_landing, unreadable_files,
                                         workbook_cells)

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _tiny_workbook(path):
    """A made-up two-sheet workbook: shared and inline strings, numbers, a date style,
    a custom date format and a blank cell."""
    sheet1 = (f'<worksheet xmlns="{MAIN}"><sheetData>'
              '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="D1" s="1"><v>45382</v></c></row>'
              '<row r="2"><c r="B2"><v>1.25</v></c><c r="C2" t="inlineStr"><is><t>NM</t></is></c>'
              '<c r="D2"/></row>'
              '<row r="3"><c r="AA3" s="2"><v>45000.75</v></c><c r="A3" t="s"><v>1</v></c></row>'
              '</sheetData></worksheet>')
    sheet2 = (f'<worksheet xmlns="{MAIN}"><sheetData><row r="6"><c r="E6" t="s"><v>2</v></c>'
              '</row></sheetData></worksheet>')
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                   '<sheet name="ESTIMATES&amp;PEs" sheetId="1" r:id="rId1"/>'
                   '<sheet name="SECTOR EPS" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">'
                   f'<Relationship Id="rId1" Type="{REL}/worksheet" Target="worksheets/s1.xml"/>'
                   f'<Relationship Id="rId2" Type="{REL}/worksheet" Target="/xl/worksheets/s2.xml"/>'
                   '</Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}"><si><t>Date</t></si>'
                   '<si><r><t>3/31/2025 </t></r><r><t>(prelim.)</t></r></si>'
                   '<si><t>2024EOPERATING EPS</t></si></sst>')
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{MAIN}"><numFmts count="1">'
                   '<numFmt numFmtId="170" formatCode="dd\\-mmm\\-yy"/></numFmts><cellXfs count="3">'
                   '<xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="170"/></cellXfs></styleSheet>')
        z.writestr("xl/worksheets/s1.xml", sheet1)
        z.writestr("xl/worksheets/s2.xml", sheet2)


def test_decode_tiny_workbook(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    _tiny_workbook(os.path.join(folder, "ix-a-eps-est 2025 03 31.xlsx"))
    with open(os.path.join(folder, "ix-b-eps-est 2025 03 31.xlsx"), "wb") as fh:
        fh.write(b"made-up broken delivery")
    with open(os.path.join(folder, "notes 2025 03 31.txt"), "w") as fh:
        fh.write("not a workbook")
    decoded = decode_workbooks(spark, folder)
    cells = {(r.sheet, r.row, r.col): (r.text, r.num, r.date)
             for r in workbook_cells(decoded).collect()}
    assert cells == {
        ("ESTIMATES&PEs", 1, 1): ("Date", None, None),
        ("ESTIMATES&PEs", 1, 4): (None, None, dt.date(2024, 3, 31)),
        ("ESTIMATES&PEs", 2, 2): (None, 1.25, None),
        ("ESTIMATES&PEs", 2, 3): ("NM", None, None),
        ("ESTIMATES&PEs", 3, 1): ("3/31/2025 (prelim.)", None, None),
        ("ESTIMATES&PEs", 3, 27): (None, None, dt.date(2023, 3, 15)),
        ("SECTOR EPS", 6, 5): ("2024EOPERATING EPS", None, None),
    }
    bad = [r.file for r in unreadable_files(decoded).collect()]
    assert bad == ["ix-b-eps-est 2025 03 31.xlsx"]
    names = sorted(r.file_name for r in discover_landing(spark, folder).collect())
    assert names == ["ix-a-eps-est 2025 03 31.xlsx", "ix-b-eps-est 2025 03 31.xlsx"]


def test_cells_without_references_escapes_and_phonetic_hints():
    # A made-up workbook with the optional parts of the format that writers leave out or add.
    import io
    import zipfile

    from valuelens.sources.workbooks import _Workbook

    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    office = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook {main} xmlns:r="{office}"><sheets><sheet name="S" r:id="a"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                    'relationships"><Relationship Id="a" Target="s.xml"/></Relationships>')
        zf.writestr("xl/sharedStrings.xml", f'<sst {main}><si><t>東京</t><rPh sb="0" eb="2"><t>トウキョウ</t></rPh></si></sst>')
        zf.writestr("xl/s.xml", f'<worksheet {main}><sheetData><row><c t="s"><v>0</v></c><c><v>2</v></c></row>'
                    '<row><c t="str"><v>a_x000D_b</v></c></row></sheetData></worksheet>')
    assert list(_Workbook(data.getvalue()).cells("f")) == [
        ("f", "S", 1, 1, "東京", None, None), ("f", "S", 1, 2, None, 2.0, None), ("f", "S", 2, 1, "a\rb", None, None)]
