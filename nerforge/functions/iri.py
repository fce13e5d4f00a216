"""Title-to-IRI keying, so that page titles join to resource IRIs in the RDF dumps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a resource IRI writes as upper-case %XX, in the order they are replaced.
# '%' goes first so that the escapes written afterwards are not escaped again.
RESERVED_CHARACTERS = ['"', "#", "<", ">", "?", "[", "\\", "]", "^", "`", "{", "|", "}"]


def resource_prefix(language: str) -> str:
    """``http://dbpedia.org/resource/`` for English (or no language), else the language's host."""
    if language in ("en", ""):
        return "http://dbpedia.org/resource/"
    return f"http://{language}.dbpedia.org/resource/"


def percent_escape(ch: str) -> str:
    return "%" + format(ord(ch), "02X")


def encode_title(title: Column) -> Column:
    """The IRI path of a title: '%' first, then space to '_', then the reserved characters.

    Accents, letter case and every other character stay as they are.
    """
    out = F.replace(title, F.lit("%"), F.lit("%25"))
    out = F.replace(out, F.lit(" "), F.lit("_"))
    for ch in RESERVED_CHARACTERS:
        out = F.replace(out, F.lit(ch), F.lit(percent_escape(ch)))
    return out


def title_to_iri(title: Column, language: str = "pt") -> Column:
    return F.concat(F.lit(resource_prefix(language)), encode_title(title))


def capitalise_first(text: Column) -> Column:
    """Upper-case the first character only, as wiki link targets are normalised."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.substring(text, 2, 2147483647))


def percent_decode(iri: Column) -> Column:
    """Replace each %XX (hex, any case) by that byte and read the result as UTF-8.

    A '%' not followed by two hex digits and a literal '+' stay as they are.
    """
    guarded = F.regexp_replace(iri, r"%(?![0-9A-Fa-f]{2})", "%25")
    guarded = F.replace(guarded, F.lit("+"), F.lit("%2B"))
    return F.url_decode(guarded)
