"""Building blocks of the DuckDB statements that state what the jobs return.

Each job module keeps its statements as top-level constants; these helpers
spell the shared rules once: outer-whitespace trimming, codebook lookup,
half-to-even percentages, current answers of the feed.
"""

from __future__ import annotations

from tabulo.functions.text import WHITESPACE


def clean(x: str) -> str:
    """DuckDB: strip the outer whitespace set, null stays null."""
    return f"trim(CAST({x} AS VARCHAR), '{WHITESPACE}')"


def code(x: str, scale: str) -> str:
    """DuckDB: the codebook code of the cleaned answer on ``scale``, else null."""
    return (
        f"(SELECT CAST(max(s.code) AS INTEGER) FROM scale_labels s "
        f"WHERE s.scale = '{scale}' AND s.label = {clean(x)})"
    )


def pct(n: str, total: str) -> str:
    """DuckDB: n / total * 100 rounded to one decimal, ties to even."""
    return f"(round_even(CAST({n} AS DOUBLE) / {total} * 100 * 10, 0) / 10)"


CURRENT_ANSWERS = """
    SELECT a.*, f.form_kind, f.wave, f.campus, q.alias, q.scale, q.form_kind AS question_kind
    FROM (
        SELECT * FROM (SELECT DISTINCT * FROM answers)
        WHERE form_id IN (SELECT form_id FROM forms) AND question_id IN (SELECT question_id FROM questions)
        QUALIFY row_number() OVER (PARTITION BY response_id, question_id ORDER BY revision DESC) = 1
    ) a
    JOIN forms f USING (form_id)
    JOIN questions q USING (question_id)
"""


def union_all(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)
