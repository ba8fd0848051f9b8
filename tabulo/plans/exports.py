"""Jobs over the raw CSV exports of the form tool.

A file's form kind comes from the form catalogue; its codebook is turned into
one header -> alias map per form kind (a few dozen entries, joined on the form
kind), so aliases, positions and the wide layout are all computed inside each
file's row with no shuffle. A load parses every file once and writes the result;
everything else reads that. Files whose trimmed headers collide cannot be loaded
unambiguously: their load fails while the others go on. They are logged and listed,
with the colliding headers, in a rejected-files table written next to the output, and
``require_all_loaded`` turns them into an error for callers that need every file.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulo.functions.text import clean
from tabulo.operators.report import survey_report
from tabulo.plans.codebook import encode_cohort
from tabulo.plans.motivation import cohort_entries
from tabulo.session import output_folder, write_and_read
from tabulo.sources.csv_text import cell_table, header_table, parse_files
from tabulo.sources.tables import ANSWER_COLUMNS, GENERAL, GENERAL_ANSWER_COLUMNS, RESEARCH, table

CELL_COLUMNS = ("file_id", "form_id", "record_no", "position", "header", "alias", "value")
TIMESTAMP_HEADER = "Timestamp"

# Refused files that a message names one by one.
NAMED_FILES = 20

log = logging.getLogger(__name__)


class CollidingHeaders(ValueError):
    """Files could not be loaded because several of their columns have the same trimmed header."""


def codebook_maps(questions: DataFrame) -> DataFrame:
    """(form_kind, aliases): each kind's trimmed question header -> alias map."""
    entries = F.collect_list(F.struct(clean("header").alias("k"), F.col("alias").alias("v")))
    return questions.groupBy("form_kind").agg(F.map_from_entries(entries).alias("aliases"))


def parsed_exports(files: DataFrame, forms: DataFrame, questions: DataFrame) -> DataFrame:
    """Parsed files with their form kind and codebook map, written once and read back."""
    kinds = forms.select("form_id", "form_kind")
    return parsed_once(parse_files(files).join(kinds, "form_id", "left"), questions)


def parsed_once(parsed: DataFrame, questions: DataFrame) -> DataFrame:
    """Write parsed files of a known ``form_kind``, with its codebook map, so no later step parses them again."""
    mapped = parsed.join(codebook_maps(questions), "form_kind", "left")
    return write_and_read(mapped, output_folder(parsed.sparkSession, "parsed_exports"))


def load_cells(files: DataFrame, forms: DataFrame, questions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(long cell table, rejected files): one row per file, record and column."""
    return split_cells(parsed_exports(files.select("file_id", "form_id", "content"), forms, questions))


def split_cells(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cells of the files that can be loaded, and the files that cannot, which are logged."""
    good = parsed.where(~F.col("collides"))
    cells = cell_table(good, "aliases", keep=["file_id", "form_id"]).select(*CELL_COLUMNS)
    return cells, rejected_files(parsed)


def rejected_files(parsed: DataFrame) -> DataFrame:
    """Files whose trimmed headers collide, naming the colliding headers; they are logged, too."""
    bad = parsed.where(F.col("collides"))
    dup = F.filter(F.array_distinct("headers"), lambda h: F.size(F.filter("headers", lambda o: o == h)) > 1)
    rejected = bad.select("file_id", "form_id", dup.alias("colliding_headers"))
    message = refusal(rejected)
    if message:
        log.warning(message)
    return rejected


def refusal(rejected: DataFrame) -> str | None:
    """What to tell the caller about refused files: how many, and the headers of the first ones."""
    first = rejected.orderBy("file_id").limit(NAMED_FILES).collect()
    named = "; ".join(f"{r.file_id}: {', '.join(map(repr, r.colliding_headers))}" for r in first)
    return f"{rejected.count()} files not loaded, as their headers collide: {named}" if first else None


def require_all_loaded(rejected: DataFrame) -> None:
    """Raise ``CollidingHeaders``, naming the headers, if a load refused any file."""
    message = refusal(rejected)
    if message:
        raise CollidingHeaders(message)


def export_files_load(spark: SparkSession, root: str) -> DataFrame:
    """Every raw CSV export as one row per cell, headers trimmed, aliases attached; written."""
    cells, rejected = load_cells(table(spark, root, "export_files"), table(spark, root, "forms"), table(spark, root, "questions"))
    folder = output_folder(spark, "export_cells")
    rejected.write.parquet(f"{folder}/rejected")
    return write_and_read(cells, f"{folder}/cells")


def csv_header_trim(spark: SparkSession, root: str) -> DataFrame:
    """Every export file's headers as written and trimmed, and whether they collide in the file.

    The headers come from a load of the files, which fails for those whose headers collide.
    """
    files = table(spark, root, "export_files").select("file_id", "form_id", "content")
    parsed = parsed_exports(files, table(spark, root, "forms"), table(spark, root, "questions"))
    rejected_files(parsed)
    return header_table(parsed).select("file_id", "position", "raw_header", "header", "collides")


def export_header_codebook_match(spark: SparkSession, root: str) -> DataFrame:
    """For every export file and question of its kind: where the question's column is, if anywhere."""
    parsed = parse_files(table(spark, root, "export_files").select("file_id", "form_id", "content"))
    kinds = table(spark, root, "forms").select("form_id", "form_kind")
    questions = table(spark, root, "questions").select(
        "form_kind", "question_id", "alias", F.col("position").alias("expected_position"), clean("header").alias("_h")
    )
    per = parsed.join(kinds, "form_id", "inner").join(questions, "form_kind", "inner")
    found = F.array_position(F.col("headers"), F.col("_h")).cast("int")
    per = per.withColumn("position", F.when(found > 0, found))
    moved = F.col("position").isNull() | (F.col("position") != F.col("expected_position"))
    return per.select("file_id", "alias", "question_id", "position", "expected_position", moved.alias("moved"))


def general_wide(parsed: DataFrame, aliases: list[str] | tuple[str, ...] = GENERAL_ANSWER_COLUMNS) -> DataFrame:
    """One wide row per file and data record: the Timestamp cell and one cell per alias."""
    alias_of = F.transform("headers", lambda h: F.try_element_at(F.col("aliases"), h))
    per_record = parsed.select(
        "file_id", "form_id", "headers", alias_of.alias("_aliases"), F.posexplode("rows").alias("_r", "_cells")
    )

    def cell_at(position: F.Column) -> F.Column:
        raw = F.when(position > 0, F.try_element_at(F.col("_cells"), position.cast("int")))
        return F.when(~raw.isin(*_tokens()), raw)

    out = [
        "file_id",
        (F.col("_r") + 1).cast("int").alias("record_no"),
        "form_id",
        cell_at(F.array_position("headers", F.lit(TIMESTAMP_HEADER))).alias("submitted_text"),
    ]
    out += [cell_at(F.array_position("_aliases", F.lit(a))).alias(a) for a in aliases]
    return per_record.select(*out)


def _tokens():
    from tabulo.functions.text import MISSING_TOKENS

    return MISSING_TOKENS


def export_rejected_files(spark: SparkSession, root: str) -> DataFrame:
    """The edited exports that cannot be loaded: one row per colliding header, with its columns' positions.

    The cells of all other files are loaded and written, as ``export_files_load`` does.
    """
    keys = ["file_id", "form_id", "file_name"]
    files = table(spark, root, "edited_exports").select(*keys, "content")
    parsed = parsed_exports(files, table(spark, root, "forms"), table(spark, root, "questions"))
    split_cells(parsed)[0].write.parquet(output_folder(spark, "edited_export_cells"))
    headers = header_table(parsed, keys).where("collides")
    positions = F.array_sort(F.collect_list("position")).alias("positions")
    return headers.groupBy(*keys, "header").agg(positions)


def csv_survey_report(general: DataFrame, research: DataFrame, questions: DataFrame, scale_labels: DataFrame) -> DataFrame:
    """The whole two-cohort report from CSV files (``file_name``, ``content``), one table of files per cohort.

    Every data record is one response. Files whose trimmed headers collide are left out
    and written, with these headers, to a table of refused files beside the report.
    """
    folder = output_folder(questions.sparkSession, "csv_survey_report")
    entries = []
    for cohort, files in ((GENERAL, general), (RESEARCH, research)):
        named = files.select(F.col("file_name").alias("file_id"), F.lit(None).cast("long").alias("form_id"), "content")
        parsed = parsed_once(parse_files(named).withColumn("form_kind", F.lit(cohort)), questions)
        rejected_files(parsed).drop("form_id").write.parquet(f"{folder}/rejected/cohort={cohort}")
        wide = general_wide(parsed.where(~F.col("collides")), ANSWER_COLUMNS[cohort])
        entries.append(cohort_entries(encode_cohort(wide, scale_labels, cohort), cohort))
    return write_and_read(survey_report(entries), f"{folder}/report")


def export_to_general_wide(spark: SparkSession, root: str) -> DataFrame:
    """The general forms' CSV exports as a wide response table, one column per alias; written."""
    forms = table(spark, root, "forms").where(F.col("form_kind") == GENERAL)
    files = table(spark, root, "export_files").select("file_id", "form_id", "content").join(forms.select("form_id"), "form_id", "left_semi")
    general = parsed_exports(files, forms, table(spark, root, "questions"))
    folder = output_folder(spark, "export_general_wide")
    rejected_files(general).write.parquet(f"{folder}/rejected")
    return write_and_read(general_wide(general.where(~F.col("collides"))), f"{folder}/wide")
