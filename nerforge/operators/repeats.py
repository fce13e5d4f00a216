"""Later occurrences of names that an article has linked before.

Articles link a name once and then repeat it as plain text. Left as it is, that text tells a
tagger that the name is none.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from nerforge.functions.names import NameIndex

#: A typed marker with its form and class, or any link marker left.
MARKED = re.compile(r"<\[(?P<form>.+?)\|(?P<name>[^|]+?)\]>|\{\[.+?\|.+?\]\}", re.DOTALL)

#: Texts that a Python worker unpacks at a time.
ROWS = 64


def mark_repeats(text: str) -> str:
    """Mark the names of earlier typed markers where they occur again outside links.

    At each place the longest name is taken. A name that was linked in two classes has the
    one of its last link.
    """
    names, out, at = NameIndex(), [], 0

    def plain(piece: str) -> None:
        done = 0
        for start, end, name in names.matches(piece) if names.values else ():
            out.extend((piece[done:start], f"<[{piece[start:end]}|{name}]>"))
            done = end
        out.append(piece[done:])

    for found in MARKED.finditer(text):
        plain(text[at:found.start()])
        out.append(found.group())
        if found["form"]:
            names.add(found["form"], found["name"])
        at = found.end()
    plain(text[at:])
    return "".join(out)


def mark_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches with the names in their texts marked, ``ROWS`` rows at a time."""
    for batch in batches:
        place = batch.schema.get_field_index("text")
        for start in range(0, batch.num_rows, ROWS):
            part = batch.slice(start, ROWS)
            texts = [None if text is None else mark_repeats(text) for text in part.column(place).to_pylist()]
            yield part.set_column(place, "text", pa.array(texts, pa.string()))


def label_repeated_names(annotated: DataFrame) -> DataFrame:
    """Articles with typed markers, also around later unlinked occurrences of the names they hold.

    ``annotated`` still has its other link markers: names within the text of a link to
    something else stay as they are.
    """
    return annotated.mapInArrow(mark_batches, annotated.schema)
