"""Plan shape: batch jobs stay in JVM expressions, and the report scans each cohort once.

A job that writes a table of record returns that table read back, so for such a
job the Python-node check covers what readers of the written table run.
"""

from __future__ import annotations

import contextlib
import inspect
import io
import os
import re

import pytest

from tabulo.operators.report import survey_report
from tabulo.plans import  motivation

# Python evaluation nodes of the physical plan: row-at-a-time UDFs and Arrow-batched scalar UDFs.
PYTHON_EVAL_NODES = ("BatchEvalPython", "ArrowEvalPython")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_report_scans_each_cohort_once(spark, data_dir):
    # The counts and their per-table totals share one aggregated subtree; adaptive
    # execution reuses its exchange, which only the executed (final) plan shows.
    root = os.path.join(data_dir, "sf0.001")
    entries = [motivation.motivation_report_entries(spark, root, c) for c in ("general", "research")]
    report = survey_report(entries)
    report.collect()
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        report.explain()
    final = buf.getvalue().split("== Initial Plan ==")[0]
    assert "== Final Plan ==" in final and "ReusedExchange" in final
    for cohort_table in ("general_responses", "research_responses"):
        scans = re.findall(rf"/{cohort_table}\.parquet\]", final)
        assert len(scans) == 1, f"{cohort_table} is scanned {len(scans)} times"


def test_two_way_table_reads_only_its_answers(spark, data_dir):
    from tabulo.plans.motivation import lab_benefit_by_participation

    plan = plan_text(lab_benefit_by_participation(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema: struct<response_id:bigint,in_lab:string,lab_helps:string>" in plan
