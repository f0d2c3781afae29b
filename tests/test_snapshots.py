"""Snapshot files read from their bytes, against plain readers of whole files."""

from __future__ import annotations

import io
import re
import xml.etree.ElementTree as ET
import zipfile

import pandas as pd
import pytest

from termflow.plans import jobs
from termflow.sources import snapshots, workbooks
from termflow.sources.tables import EmptySourceError

COLUMNS = {"ID": "id", "PERIODO": "period", "PROGRAMA": "program", "PPP": "ppp", "PPA": "ppa", "ESTADO_ORIGINAL": "source_state",
           "AUTOMATA_ESTADO_MATH": "state", "TRANSICION_MATH": "symbol"}
SCHEMA = "snapshot_id long, path string, written_at timestamp, content binary"


def workbook(rows: list[str], shared: str = "") -> bytes:
    """A made-up workbook whose first sheet has these rows as XML."""
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/workbook.xml", f'<workbook {main} xmlns:r="{rel}"><sheets><sheet name="a" r:id="x"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="x" Target="worksheets/a.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f"<sst {main}>{shared}</sst>")
        z.writestr("xl/worksheets/a.xml", f"<worksheet {main}><sheetData>{''.join(rows)}</sheetData></worksheet>")
    return out.getvalue()


def whole_file(path: str, content: bytes) -> pd.DataFrame | None:
    """Texts of a file by header, None if it can't be read."""
    if path.lower().endswith(".csv"):
        return pd.read_csv(io.BytesIO(content), dtype=str, keep_default_na=False, encoding="utf-8-sig") if content else None
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None
    name = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
    first = ET.fromstring(z.read("xl/workbook.xml")).find("m:sheets/m:sheet", name).attrib
    target = {r.get("Id"): r.get("Target") for r in ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))}[
        next(v for k, v in first.items() if k.endswith("}id"))]
    strings = [
        "".join(t.text or "" for t in si.iter() if t.tag.endswith("}t"))
        for si in (ET.fromstring(z.read("xl/sharedStrings.xml")) if "xl/sharedStrings.xml" in z.namelist() else [])
    ]
    table = []
    for row in ET.fromstring(z.read(f"xl/{target}")).iter(f"{{{name['m']}}}row"):
        cells = {}
        for c in row:
            ref = re.match("[A-Z]+", c.get("r") or "")
            at = (len(ref[0]) - 1) * 26 + ord(ref[0][-1]) - 65 if ref else max(cells, default=-1) + 1
            text = "".join(t.text or "" for t in c.iter() if t.tag[-2:] in ("}t", "}v"))
            cells[at] = strings[int(text)] if c.get("t") == "s" else text
        table.append(cells)
    return pd.DataFrame([{h: r.get(i, "") for i, h in table[0].items()} for r in table[1:]], columns=list(table[0].values()))


def expected_rows(files: pd.DataFrame) -> dict:
    files = files.sort_values(["written_at", "snapshot_id"]).drop_duplicates("path", keep="last")
    return {(r.snapshot_id, r.path): whole_file(r.path, r.content) for r in files.itertuples()}


def cell(column: str, text: str):
    if not text:
        return None
    return int(float(text)) if column == "PERIODO" else float(text) if column in ("PPP", "PPA") else text


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_training_directories(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    files = expected_rows(spark.read.parquet(f"{folder}/snapshot_files.parquet").toPandas())
    expected = []
    for (i, path), table in files.items():
        directory = path[: path.rfind("/") + 1]
        csvs = any(p.startswith(directory) and "/" not in p[len(directory):] and p.endswith(".csv") for _, p in files)
        if not directory.endswith("/train/") or not path.endswith(".csv" if csvs else ".xlsx"):
            continue
        if table is None:
            expected.append((i, path, 0, *[None] * 8))
            continue
        for n, row in enumerate(table.to_dict("records"), 1):
            expected.append((i, path, n, *(cell(c, row.get(c, "")) for c in COLUMNS)))
    found = jobs.scan_directory(spark, folder).collect()
    assert len(expected) > 500 and sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audit(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    found = {r["snapshot_id"]: r for r in jobs.audit_snapshots(spark, folder).collect()}
    files = expected_rows(spark.read.parquet(f"{folder}/snapshot_files.parquet").toPandas())
    assert set(found) == {i for i, _ in files}
    for (i, path), table in files.items():
        r = found[i]
        if table is None:
            assert (r["outcome"], r["missing_columns"], r["n_rows"], r["n_samples"]) == ("unreadable" if path.endswith("xlsx") else "empty", None, None, None)
            continue
        seen, samples = set(), 0
        rows = [(cell("PERIODO", x["PERIODO"]), n, x) for n, x in enumerate(table.to_dict("records"))]
        for _, _, x in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1])):
            samples += bool(x["ID"] in seen and x["AUTOMATA_ESTADO_MATH"])
            seen |= {x["ID"]} - {""}
        assert (r["outcome"], r["missing_columns"], r["n_rows"]) == ("ok" if samples else "no_samples", [], len(table))
        assert r["n_samples"] == samples


def test_files_of_every_kind(spark):
    """Made-up files: quoted line breaks, other encodings, exponents, left-out rows and cells, truncated workbooks."""
    row = '<row><c t="inlineStr"><is><t>ID</t></is></c><c t="s"><v>0</v></c></row>'
    good = workbook([row, '<row r="4"><c r="A4"><v>2.0110001E11</v></c><c r="B4" t="s"><v>9</v></c></row>', "<row/>"], "<si><r><t>PE</t></r><r><t>RIODO</t></r></si>")
    files = [
        ("a.csv", b"\xef\xbb\xbfPROGRAMA,ID,X\r\n\"two\r\nlines, \"\"quoted\"\"\",007,1\r\n\r\n short\r\n"),
        ("b.CSV", "ID\né\n".encode("latin-1")), ("c.xlsx", good), ("d.xlsx", good[:-30]), ("e.txt", b"ID\n1\n"), ("f.csv", b""),
        ("g.csv", b"ID,PERIODO,PROGRAMA,PPP,PPA,AUTOMATA_ESTADO_MATH\n1,x,p,1,1,s\n"), ("noname", b"1"),
        ("h.xlsx", workbook(["<row><c t='s'><v>0</v></c></row>", "<row></sheet>"])),
    ]
    table = spark.createDataFrame([(i, p, None, bytearray(c)) for i, (p, c) in enumerate(files)], SCHEMA)
    rows = [r for r in snapshots.typed(snapshots.read_files(table)).collect() if r["row_num"]]
    found = sorted((r["path"], r["row_num"], r["id"], r["period"], r["program"]) for r in rows)
    assert found == [("a.csv", 1, "007", None, 'two\r\nlines, "quoted"'), ("a.csv", 2, None, None, " short"),
                     *[("c.xlsx", n, None, None, None) for n in (1, 2)], ("c.xlsx", 3, "201100010000", None, None), ("g.csv", 1, "1", None, "p")]
    outcomes = {r["path"]: r["outcome"] for r in snapshots.audit_snapshots(table).collect()}
    assert outcomes == {"a.csv": "missing_columns", "b.CSV": "unreadable", "c.xlsx": "missing_columns", "d.xlsx": "unreadable", "e.txt": "unsupported",
                        "f.csv": "empty", "g.csv": "bad_number", "noname": "unsupported", "h.xlsx": "unreadable"}
    cells = {(r["path"], r["row_num"]): r["cells"] for r in workbooks.scan_workbooks(table.filter("path like '%xlsx'")).collect()}
    assert cells[("d.xlsx", 0)] is None and cells[("h.xlsx", 0)] is None and cells[("c.xlsx", 3)][0]["value"] == "2.0110001E11"
    with pytest.raises(EmptySourceError):
        snapshots.scan_directory(table)


def test_training_from_the_latest_snapshots(spark, data_root, tmp_path):
    found = jobs.train_from_latest_snapshot(spark, f"{data_root}/sf0.01").first()
    audit = {r["path"]: r for r in jobs.audit_snapshots(spark, f"{data_root}/sf0.01").collect()}
    assert 0 < found["n_files"] < len(audit) and found["n_samples"] == found["n_train"] + found["n_test"]
    assert found["n_test"] == -(-found["n_samples"] // 5) and found["n_samples"] < found["n_rows"]
    assert found["recall_macro"] > 0.3 and found["accuracy_test"] > 0.3
    broken = [(1, "a/b/procesado_1.csv", None, bytearray(b""))]
    for rows, error in ((broken, snapshots.UnreadableSnapshotError), ([], EmptySourceError)):
        folder = tmp_path / f"{len(rows)}"
        spark.createDataFrame(rows, SCHEMA).write.parquet(str(folder / "snapshot_files.parquet"))
        with pytest.raises(error):
            jobs.train_from_latest_snapshot(spark, str(folder))
