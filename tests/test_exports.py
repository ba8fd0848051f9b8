"""The CSV-as-text parser against Python's csv module, and header handling."""

from __future__ import annotations

import csv
import io
import os

import pytest

from tabulo.functions.text import MISSING_TOKENS, clean
from tabulo.plans.exports import CollidingHeaders, csv_survey_report, general_wide, load_cells, parsed_exports, require_all_loaded
from tabulo.sources.csv_text import cell_table, header_table, parse_files, read_csv_files

# Made-up export files for the test: byte-order mark, CRLF, quotes, commas and
# line breaks inside cells, padded headers, missing cells and tokens.
FILES = [
    (1, '﻿"Timestamp","Q one. ","Q, two? "\n"2024/01/01 1:00:00 AM GMT-3","say ""hi"", ok","x"\n'
        '"2024/01/02 1:00:00 PM GMT-3",,NA\n"t","line one\nline two","NA"'),
    (2, '"Timestamp","A"\r\n"t1"," NA "\r\n"t2",""\r\n"t3","#N/A"\r\n'),
    (3, '"q","q "\n"1","2"\n'),
]


def python_cells(content: str):
    text = content[1:] if content.startswith("﻿") else content
    recs = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    return recs[0], recs[1:]


def expected_rows(files):
    out = []
    for file_id, content in files:
        header, data = python_cells(content)
        for rno, rec in enumerate(data, start=1):
            for pos, cell in enumerate(rec, start=1):
                value = None if cell in MISSING_TOKENS else cell
                out.append((file_id, rno, pos, header[pos - 1].strip() if pos <= len(header) else None, value))
    return sorted(out, key=repr)


def test_cells_match_python_csv_reader(spark):
    files = spark.createDataFrame(FILES, "file_id long, content string")
    got = cell_table(parse_files(files)).select("file_id", "record_no", "position", "header", "value").collect()
    assert sorted([tuple(r) for r in got], key=repr) == expected_rows(FILES)


def test_headers_trimmed_and_collisions_flagged(spark):
    files = spark.createDataFrame(FILES, "file_id long, content string")
    rows = {(r.file_id, r.position): (r.raw_header, r.header, r.collides) for r in header_table(parse_files(files)).collect()}
    assert rows[(1, 2)] == ("Q one. ", "Q one.", False)
    assert rows[(1, 3)] == ("Q, two? ", "Q, two?", False)
    assert rows[(3, 1)] == ("q", "q", True) and rows[(3, 2)] == ("q ", "q", True)


def test_real_exports_match_python_csv_reader(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    files = spark.read.parquet(f"{root}/export_files.parquet").select("file_id", "content")
    contents = [(r.file_id, r.content) for r in files.collect()]
    got = cell_table(parse_files(files)).select("file_id", "record_no", "position", "header", "value").collect()
    assert sorted([tuple(r) for r in got], key=repr) == expected_rows(contents)


def test_general_wide_places_cells_by_header_not_position(spark):
    files = spark.createDataFrame(
        # Made-up general export with its columns out of codebook order.
        [(9, 100, '"Lab helps? ","Timestamp","In a lab?"\n"Concordo totalmente","t","NA"\n')],
        "file_id long, form_id long, content string",
    )
    forms = spark.createDataFrame([(100, "general")], "form_id long, form_kind string")
    questions = spark.createDataFrame(
        [("general", "lab_helps", "Lab helps?"), ("general", "in_lab", "In a lab? ")],
        "form_kind string, alias string, header string",
    )
    wide = general_wide(parsed_exports(files, forms, questions), aliases=("in_lab", "lab_helps")).first()
    assert (wide.record_no, wide.submitted_text, wide.in_lab, wide.lab_helps) == (1, "t", None, "Concordo totalmente")


@pytest.mark.parametrize("text", ["a", " a ", None])
def test_clean_header_values(spark, text):
    df = spark.createDataFrame([(text,)], "h string")
    assert df.select(clean("h").alias("h")).first().h == (text.strip() if text is not None else None)


def test_inner_quotes_and_short_records_keep_every_cell(spark):
    text = 'a,b,c\n5" pipe,"x, ""y""",z\nonly\n'
    files = spark.createDataFrame([(1, text)], "file_id long, content string")
    rows = cell_table(parse_files(files)).select("record_no", "header", "value").collect()
    assert sorted(tuple(r) for r in rows) == [
        (1, "a", '5" pipe'), (1, "b", 'x, "y"'), (1, "c", "z"), (2, "a", "only"), (2, "b", None), (2, "c", None)
    ]


def test_report_from_csv_files_on_disk(spark, data_dir, tmp_path):
    # Made-up exports: short line, extra column, inner quote, and a file that repeats a header.
    tables = f"{data_dir}/sf0.001"
    questions, labels = (spark.read.parquet(f"{tables}/{n}.parquet") for n in ("questions", "scale_labels"))
    header = {r.alias: r.header.strip() for r in questions.where("form_kind = 'general'").collect()}
    for kind in ("general", "research"):
        (tmp_path / kind).mkdir()
    first = f'"{header["lab_helps"]}",note,"{header["in_lab"]} "\nConcordo totalmente,5" pipe,Sim\nConcordo totalmente\n'
    (tmp_path / "general" / "a.csv").write_text(first, encoding="utf-8")
    (tmp_path / "general" / "b.csv").write_text("note, note\nx,y\n", encoding="utf-8")
    (tmp_path / "research" / "c.csv").write_text("other\nx\n", encoding="utf-8")
    general, research = (read_csv_files(spark, str(tmp_path / kind)) for kind in ("general", "research"))
    rows = csv_survey_report(general, research, questions, labels).where("cohort = 'general'").collect()
    got = {(r.kind, r.row_question, r.row_value, r.col_value): (r["count"], r.percent) for r in rows}
    assert got["frequency", "lab_helps", "Concordo totalmente", None] == (2, 100.0)
    assert got["frequency", "in_lab", "Sim", None] == (1, 50.0) and got["frequency", "in_lab", None, None] == (1, 50.0)
    assert got["crosstab", "in_lab", "1", "5"] == (1, 100.0)
    assert got["frequency", "may_switch", None, None] == (2, 100.0) and len(got) == 7


def test_a_file_with_colliding_headers_fails_and_the_others_load(spark, caplog):
    files = spark.createDataFrame(FILES, "file_id long, content string").selectExpr("file_id", "100L AS form_id", "content")
    forms = spark.createDataFrame([(100, "general")], "form_id long, form_kind string")
    questions = spark.createDataFrame([("general", "a", "A")], "form_kind string, alias string, header string")
    cells, rejected = load_cells(files, forms, questions)
    assert {r.file_id for r in cells.collect()} == {1, 2}
    assert [(r.file_id, r.colliding_headers) for r in rejected.collect()] == [(3, ["q"])]
    assert "3: 'q'" in caplog.text
    with pytest.raises(CollidingHeaders, match="1 files not loaded, as their headers collide: 3: 'q'"):
        require_all_loaded(rejected)
    require_all_loaded(rejected.limit(0))
    # The files are parsed once: what comes after reads the parsed table.
    assert "regexp_extract_all" not in cells._jdf.queryExecution().toString()
