"""Infobox templates of one page's wikitext, nested brackets respected."""

from __future__ import annotations

import re

COMMENT = re.compile(r"<!--.*?(?:-->|\Z)", re.DOTALL)
BRACKET = re.compile(r"\{\{|\}\}|\[\[|\]\]")
OPENER = {"}}": "{{", "]]": "[["}
INFOBOX_PREFIX = "Info/"


def bracket_pairs(text: str) -> dict[int, tuple[int, str]]:
    """Where each matched opener's closer stands, and the opener, by the opener's place.

    A closer goes with the nearest open bracket of its kind. Openers left in between and
    brackets without a partner are ordinary text.
    """
    opened, waiting, pairs = [], {"{{": 0, "[[": 0}, {}
    for found in BRACKET.finditer(text):
        bracket = found.group()
        if bracket in waiting:
            opened.append((found.start(), bracket))
            waiting[bracket] += 1
        elif waiting[OPENER[bracket]]:
            while True:
                place, opener = opened.pop()
                waiting[opener] -= 1
                if opener == OPENER[bracket]:
                    pairs[place] = (found.start(), opener)
                    break
    return pairs


def template_parts(text: str, start: int, end: int, pairs: dict[int, tuple[int, str]]) -> list[tuple[str, str | None]]:
    """The parts of a template between its brackets, each cut at its first '=': (name, value), value None without one."""
    parts, at, begin, equals = [], start, start, None
    while True:
        if at < end and at in pairs:
            at = pairs[at][0] + 2
        elif at >= end or text[at] == "|":
            cut = equals if equals is not None else end if at >= end else at
            parts.append((text[begin:cut], None if equals is None else text[equals + 1:at]))
            if at >= end:
                return parts
            at, begin, equals = at + 1, at + 1, None
        else:
            if text[at] == "=" and equals is None:
                equals = at
            # On to the next character that can matter.
            at += 1
            while at < end and text[at] not in "|={[":
                at += 1


def infoboxes(body: str, prefix: str = INFOBOX_PREFIX) -> list[tuple[str, list[tuple[str, str]]]]:
    """(template, [(parameter, value)]) of a page's infoboxes, in the order in which they open.

    An infobox is a template at any depth whose name starts with ``prefix``. Parameters
    without a name are numbered from 1. Of a repeated parameter the last value counts, and an
    empty value is none. White space around names and values goes.
    """
    text, found = COMMENT.sub("", body), []
    pairs = bracket_pairs(text)
    for start, (end, opener) in sorted(pairs.items()):
        if opener != "{{" or not text[start + 2:end].lstrip().startswith(prefix):
            continue
        (name, rest), *parts = template_parts(text, start + 2, end, pairs)
        values, unnamed = {}, 0
        for parameter, value in parts:
            if value is None:
                unnamed += 1
                parameter, value = str(unnamed), parameter
            values[parameter.strip()] = value.strip()
        found.append(((name if rest is None else f"{name}={rest}").strip(), [(p, v) for p, v in values.items() if v]))
    return found
