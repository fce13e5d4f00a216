"""SQL statements of query results, one ``NAME.sql`` file per query.

Each statement reads the input tables as views under their own names (``wiki_pages``,
``page_edits``, ``type_lines`` and so on) and states what the query of the same name
returns, in plain SQL that an independent engine can run. The tests compare the Spark
jobs with these statements.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statements() -> dict[str, str]:
    """Query name to SQL text, for every statement in this folder."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
