"""Column expressions that classify and split RDF dump lines.

A dump line is one ``<subject> <predicate> <object> .`` triple. A line is

* a *comment* when it starts with ``#``,
* *blank* when it is empty or white space only,
* *accepted* when, after trailing white space is removed, it splits on runs of white
  space into exactly four fields (a leading blank makes an empty first field, so an
  indented line is never accepted),
* *malformed* otherwise.

Fields 1 to 3 lose every ``<`` and ``>``; field 4 (the final dot) is discarded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Java's \s defines it, spelled out so the same class reads alike in other engines.
WS = r"[ \t\n\x0B\f\r]"

COMMENT, BLANK, ACCEPTED, MALFORMED = "comment", "blank", "accepted", "malformed"


def stripped_line(line: Column) -> Column:
    """The line without trailing white space."""
    return F.regexp_replace(line, WS + "+$", "")


def line_fields(line: Column) -> Column:
    """The fields of a line: trailing white space removed, split on runs of white space."""
    return F.split(stripped_line(line), WS + "+")


def field_count(line: Column) -> Column:
    return F.size(line_fields(line)).cast("int")


# Exactly four non-empty fields, the first at the very start, trailing white space allowed:
# the same lines as "four fields after stripping and splitting, first field non-empty",
# matched in one linear pass with the first three fields captured.
FIELD = r"([^ \t\n\x0B\f\r]+)"
FOUR_FIELDS = rf"^{FIELD}{WS}+{FIELD}{WS}+{FIELD}{WS}+[^ \t\n\x0B\f\r]+{WS}*$"
BLANK_LINE = rf"^{WS}*$"


def is_accepted(line: Column) -> Column:
    return ~line.startswith("#") & line.rlike(FOUR_FIELDS)


def line_kind(line: Column) -> Column:
    """One of ``comment``, ``blank``, ``accepted`` or ``malformed``."""
    return (
        F.when(line.startswith("#"), F.lit(COMMENT))
        .when(line.rlike(BLANK_LINE), F.lit(BLANK))
        .when(line.rlike(FOUR_FIELDS), F.lit(ACCEPTED))
        .otherwise(F.lit(MALFORMED))
    )


def field(line: Column, i: int) -> Column:
    """Field ``i`` (1 to 3) of an accepted line, brackets dropped."""
    return drop_brackets(F.regexp_extract(line, FOUR_FIELDS, i))


def drop_brackets(c: Column) -> Column:
    """Remove every ``<`` and ``>``, not only the outer pair."""
    return F.translate(c, "<>", "")
