"""Names found in running text against a plain search at every place."""

from __future__ import annotations

import random

import pyarrow as pa
from nerforge.operators.repeats import ROWS, mark_batches, mark_repeats

NAMES = ["Ana", "Ana Lima", "Ana Lima de Sá", "de", "Rio", "Rio de", "(Rio)", "São", "óx", "Lima (", " x", "A&B", "Sá"]


def is_word(character):
    import unicodedata
    return unicodedata.category(character)[0] in "LMN"


def plain_search(text, names):
    """Try every name at every place, the longest first."""
    found, at = [], 0
    inside = lambda k: 0 < k < len(text) and is_word(text[k - 1]) and is_word(text[k])
    while at < len(text):
        fits = [n for n in names if text.startswith(n, at) and not inside(at) and not inside(at + len(n))]
        if fits:
            best = max(fits, key=len)
            found.append((at, best))
            at += len(best)
        else:
            at += 1
    return found


def texts(seed, count):
    draw = random.Random(seed)
    parts = [*NAMES, "Anas", "xRio", "lima", " ", " ", " ", ", ", "\n", "🙂", "_", "é"]
    return ["".join(draw.choice(parts) for _ in range(draw.randrange(30))) for _ in range(count)]


def test_only_later_unlinked_names_are_marked():
    text = "Ana viu <[Ana|Person]>. Ana e Anas em {[Rio de Ana|http://x]}; <[Ana Lima|Place]> Ana Lima, Ana"
    assert mark_repeats(text) == ("Ana viu <[Ana|Person]>. <[Ana|Person]> e Anas em {[Rio de Ana|http://x]}; "
                                  "<[Ana Lima|Place]> <[Ana Lima|Place]>, <[Ana|Person]>")
    assert mark_repeats("nada") == "nada"


def test_few_texts_are_unpacked_at_a_time():
    texts = ["<[Ana|Person]> e Ana", None] * 200
    parts = list(mark_batches([pa.RecordBatch.from_pydict({"iri": list(range(400)), "text": texts})]))
    assert max(part.num_rows for part in parts) == ROWS < 400
    assert [row for part in parts for row in part.column("iri").to_pylist()] == list(range(400))
    assert [text for part in parts for text in part.column("text").to_pylist()] == ["<[Ana|Person]> e <[Ana|Person]>", None] * 200
