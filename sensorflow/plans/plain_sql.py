"""Plain SQL statements of what some jobs compute, for checking the jobs on another engine.

Each statement reads the input tables as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Job name -> statement file.
STATEMENTS = {
    "word_count_job": "word_counts.sql",
    "word_count_by_file": "word_counts_by_file.sql",
    "top_words": "top_words.sql",
    "price_upsert_job": "latest_prices.sql",
    "alert_rule_validation": "rule_checks.sql",
}


def statement(job: str) -> str:
    return (SQL_DIR / STATEMENTS[job]).read_text(encoding="utf-8")


def all_statements() -> dict[str, str]:
    return {job: statement(job) for job in STATEMENTS}
