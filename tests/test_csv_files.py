"""Reading real CSV files: a folder of extract files and an exported sheet with a banner line."""

import csv
import random
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tierfare.sources.csv_files import drop_blank_rows, keep_positions, read_sheet, scan_csv_folder


def _write_files(lines_df, folder: Path):
    files = {}
    for r in lines_df.collect():
        files.setdefault(r.file_name, {})[r.line_number] = r.line
    for name, lines in files.items():
        text = "\n".join(lines[i] for i in sorted(lines)) + "\n"
        (folder / name).write_text(text, encoding="utf-8")


def test_line_numbers_survive_split_files(spark, scratch_dir):
    target = Path(scratch_dir) / "big"
    target.mkdir()
    rows = ["\ufeffTracking ID,Billing Weight"] + [f"T{i},{i % 7}.5" for i in range(60000)]
    (target / "big.csv").write_text("\n".join(rows) + "\n", encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        scanned = scan_csv_folder(spark, str(target))
        got = scanned.rows.select("line_number", "tracking_id").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == 60000
    assert all(r.tracking_id == f"T{r.line_number - 2}" for r in got)


def test_sheet_with_banner_and_blank_cells(spark, scratch_dir):
    # made up for the test: a rate sheet export with a title line above its header
    path = Path(scratch_dir) / "rates.csv"
    path.write_text(
        "Rate card November,,,\n"
        "Ori L2 Name,Dest L2 Name,Existing Rate,Intra Jawo?\n"
        'Hub,"Alpha, North","12,500",Yes\n'
        ",,,\n"
        "Port,Beta,,\n",
        encoding="utf-8",
    )
    text = read_sheet(spark, str(path), header_line=2, blank_as_null=False).collect()
    assert [tuple(r) for r in text] == [("Hub", "Alpha, North", "12,500", "Yes"), ("Port", "Beta", "", "")]
    typed = read_sheet(spark, str(path), header_line=2, rename={"Intra Jawo?": "intra_island"})
    assert typed.columns == ["ori_l2_name", "dest_l2_name", "existing_rate", "intra_island"]
    assert typed.filter(F.col("existing_rate").isNull()).count() == 1
    assert keep_positions(typed, [1, 3]).columns == ["dest_l2_name", "intra_island"]
    with pytest.raises(ValueError, match="9"):
        keep_positions(typed, [1, 3, 9])
    assert drop_blank_rows(typed.select("existing_rate", "intra_island")).count() == 1


def test_cells_with_line_breaks_in_drifting_files(spark, scratch_dir):
    # made up for the test: two files with different column orders, a remark with line breaks, an open quote
    target = Path(scratch_dir) / "multi"
    target.mkdir()
    (target / "a.csv").write_bytes(
        b'\xef\xbb\xbfTracking ID,Billing Weight,L2 Name,Remarks\r\nT1,1.5,"Alpha, North","two\r\n\r\n""lines"""\r\nT2,NA,Beta 5" box,\r\n'
        b',,,\r\n\r\nT3,2,5,Gamma,\r\nT6,1,Delta,"left open\r\nT7,1,Delta,\r\n'
    )
    (target / "b.csv").write_text(
        'L2 Name,Tracking ID,Billing Weight\n Gamma ,T3,2\nDelta,T4,"1,5"\nC,2,,5\n"Two\nlines",T5,3', encoding="utf-8"
    )
    ingest = scan_csv_folder(spark, str(target), cells_hold_line_breaks=True)
    rows = [(r.file_name, r.line_number, r.tracking_id, r.l2_name, r.billing_weight) for r in ingest.rows.collect()]
    assert sorted(rows) == [
        ("a.csv", 2, "T1", "Alpha, North", Decimal("1.5")),
        ("a.csv", 5, "T2", 'Beta 5" box', None),
        ("b.csv", 2, "T3", " Gamma ", 2),
        ("b.csv", 5, "T5", "Two\nlines", 3),
    ]
    assert sorted((r.file_name, r.line_number, r.reason) for r in ingest.quarantine.collect()) == [
        ("a.csv", 8, "too_many_fields"),
        ("a.csv", 9, "unclosed_quote"),
        ("b.csv", 3, "bad_weight"),
        ("b.csv", 4, "too_many_fields"),
    ]


def read_records(text):
    """Records of a file's text, read character by character: (first line, text, left open)."""
    found, at, line, start, record = [], 0, 1, 1, ""
    cell_start, quoted = True, False
    while at < len(text):
        c, pair = text[at], text[at : at + 2]
        if quoted and pair == '""':
            record, at = record + pair, at + 2
            continue
        if quoted:
            quoted = c != '"'
        elif c == "\n":
            found.append((start, record.removesuffix("\r"), False))
            record, start, cell_start, line, at = "", line + 1, True, line + 1, at + 1
            continue
        else:
            quoted, cell_start = cell_start and c == '"', c == ","
        if quoted:
            cell_start = False
        line += c == "\n"
        record, at = record + c, at + 1
    return found + [(start, record.split("\n")[0] if quoted else record, quoted)]
