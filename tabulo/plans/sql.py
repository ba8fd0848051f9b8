"""All DuckDB statements, by job name."""

from __future__ import annotations

from tabulo.plans import depth_sql, feed_sql, followup_sql, motivation_sql, submissions_sql
from tabulo.streaming import reminders_sql

ORACLE_SQL: dict[str, str] = {
    **motivation_sql.SQL,
    **feed_sql.SQL,
    **submissions_sql.SQL,
    **followup_sql.SQL,
    **depth_sql.SQL,
    **reminders_sql.SQL,
}
