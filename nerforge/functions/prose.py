"""Wikitext of one page as a line of prose with link markers ``{[form|IRI]}``."""

from __future__ import annotations

import re

import pyarrow as pa
import regex

from nerforge.functions.iri import RESERVED_CHARACTERS, percent_escape
from nerforge.functions.wikitext import (LINK, MATH_BLOCK, MEDIA_LINK, PIPE, PRIVATE, QUOTE_RUN, REF_BLOCK, REF_SELF_CLOSING,
                                         SOURCE_BLOCK, TEMPLATE_EDGE, TEMPLATE_FLAT, TEMPLATE_INNERMOST)

BLANK = " \t\n\r\f\v"
# A line starts behind one of these, which a pattern for lines takes as its first group. Texts get one in front.
LINE = r"([\n\r\x85\u2028\u2029])"
LINE_END = r"(?=[\r\x85\u2028\u2029]|(?<!\r)\n|\Z)"

# (what a text with a match must hold, pattern, replacement), in the order in which they apply.
BLOCKS = [(held, re.compile(pattern, re.ASCII), new) for held, pattern, new in [
    ("<!--", r"(?s)<!--.*?(?:-->|\Z)", ""),
    ("<ref", REF_SELF_CLOSING, ""),
    ("<ref", REF_BLOCK, ""),
    ("<source", SOURCE_BLOCK, " Source code. "),
]]
LINES = [(held, re.compile(pattern, re.ASCII), new) for held, pattern, new in [
    ("[[", MEDIA_LINK, ""),
    ("=", LINE + r"=[^\n]*=[ \t\r]*" + LINE_END, r"\1"),
    ("{|", LINE + r"[ \t]*\{\|[^\n]*" + LINE_END, r"\1"),
    ("|}", LINE + r"[ \t]*\|\}", r"\1"),
    ("|-", LINE + r"[ \t]*\|-[^\n]*" + LINE_END, r"\1"),
]]
INLINE = [(held, re.compile(pattern, re.ASCII), new) for held, pattern, new in [
    ("''", QUOTE_RUN, ""),
    ("[", r"\[(?:https?|ftp)://[^\s\]]*(?:\s+([^\]]*))?\]", r"\1"),
    ("<", r"</?[A-Za-z][^<>]*>", " "),
]]
# A line of cells is cut at '||' or '!!'; what stands before a single '|' of a cell are its attributes.
CELLS_LINE = re.compile(LINE + r"[ \t]*[|!]([^\n]*)" + LINE_END)
CELL_SEPARATOR = re.compile(r"\|\||!!")
CELL_ATTRIBUTES = re.compile(r"^(?:\s*[\w-]+\s*=\s*(?:\"[^\"|]*\"|'[^'|]*'|[^\s\"'|]+))+\s*\|", re.ASCII)
# A redirect that stood behind a comment or a line break keeps its '#', by which it is recognised.
LIST_MARKER = re.compile(LINE + r"(?!\s*#(?i:redirect))[*#:;]+", re.ASCII)
# Character references that stand for themselves in prose.
ENTITIES = {"&nbsp;": " ", "&#160;": " ", "&ndash;": "–", "&mdash;": "—", "&quot;": '"', "&#39;": "'", "&apos;": "'",
            "&lt;": "<", "&gt;": ">", "&amp;": "&"}
MARKS, MATH, EDGE, INNERMOST, FLAT = (re.compile(p, re.ASCII) for p in (f"[{PRIVATE}]", MATH_BLOCK, TEMPLATE_EDGE, TEMPLATE_INNERMOST, TEMPLATE_FLAT))
MENTION = regex.compile(LINK)
ESCAPES = str.maketrans({c: percent_escape(c) for c in ["%", *RESERVED_CHARACTERS]})
ESCAPED = re.compile(f"[{re.escape('%' + ''.join(RESERVED_CHARACTERS))}]")


def replaced(text: str, rules: list[tuple[str, re.Pattern, str]]) -> str:
    for held, pattern, new in rules:
        if held in text:
            text = pattern.sub(new, text)
    return text


def without_templates(text: str) -> str:
    """Templates go innermost first, once for each level of the text, then anything left by the flat rule."""
    if "{{" not in text:
        return text
    now = most = 0
    for edge in EDGE.findall(text):
        now = now + 1 if edge == "{{" else max(now - 1, 0)
        most = max(most, now)
    for _ in range(most):
        text = INNERMOST.sub("", text)
    return FLAT.sub(r"\1", text)


def trimmed(text: str) -> str:
    """Without blanks at both ends, nor in front of a last Unicode line end."""
    last = text[-1:]
    if last and last in "\x85\u2028\u2029":
        text = text[:-1].rstrip(BLANK) + last
    return text.strip(BLANK)


def plain_cells(line: re.Match) -> str:
    return line[1] + " ".join(CELL_ATTRIBUTES.sub("", cell) for cell in CELL_SEPARATOR.split(line[2]))


def plain(text: str) -> str:
    """Text between links: quote markup, external link syntax and HTML tags removed, character references decoded."""
    text = replaced(text, INLINE)
    if "&" in text:
        for reference, character in ENTITIES.items():
            text = text.replace(reference, character)
    return text


def link_marker(content: str, trail: str, prefix: str) -> str:
    """``{[form|IRI]} `` for one link, or the form alone when it is not a mention.

    Letters that directly follow a labelled link stay in the text behind its marker. A pipe
    within the form is written as ``PIPE``.
    """
    written, labelled, label = content.partition("|")
    form, rest = (replaced(label, INLINE[:1]), trail) if labelled else (written + trail, "")
    form, target = trimmed(form), trimmed(written.partition("#")[0])
    if not form or not target:
        return form + rest
    path = (target[0].upper() + target[1:]).replace(" ", "_")
    if ESCAPED.search(path):
        path = path.translate(ESCAPES)
    return f"{{[{form.replace('|', PIPE)}|{prefix}{path}]}}{rest} "


def page_prose(body: str, prefix: str, math: str) -> str:
    """The prose of a page; ``prefix`` starts the IRIs, ``math`` stands for formulas."""
    text = replaced("\n" + MARKS.sub("", body), BLOCKS)
    if "<math" in text:
        text = MATH.sub(f" {math} ", text)
    text = replaced(without_templates(text), LINES)
    text = LIST_MARKER.sub(r"\1", CELLS_LINE.sub(plain_cells, text))
    parts, end = [], 0
    for link in MENTION.finditer(text):
        parts += plain(text[end:link.start()]), link_marker(link[1], link[2], prefix)
        end = link.end()
    text = "".join([*parts, plain(text[end:])])
    for blank in BLANK[1:]:
        text = text.replace(blank, " ")
    while "  " in text:
        text = text.replace("  ", " ")
    return text.strip("".join(map(chr, range(0x21))))


def prose(bodies: pa.Array, prefixes: pa.Array, maths: pa.Array) -> pa.Array:
    """``page_prose`` of a column of pages; a page without a body has an empty one."""
    prefix, math = (column[0].as_py() if len(column) else "" for column in (prefixes, maths))
    return pa.array((page_prose(body.as_py() or "", prefix, math) for body in bodies), pa.string())
