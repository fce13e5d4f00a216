"""Pages read from a dump of many bzip2 streams by its index."""

from __future__ import annotations

import bz2
from pathlib import Path
from xml.sax.saxutils import escape

from nerforge.sources.multistream import read_index, read_indexed_pages, read_selected_pages


def write_dump(folder: Path, name: str, blocks: list, broken=()) -> None:
    """Blocks of (page_id, title, body) behind a header stream; broken ones can't be unpacked."""
    data, lines = bz2.compress(b"<mediawiki><siteinfo/>"), []
    for place, pages in enumerate(blocks):
        xml = "".join(f"<page><title>{escape(t)}</title><ns>0</ns><id>{i}</id><revision><id>9</id>" + ("<text/>" if b is None else f"<text>{escape(b, {chr(13): '&#13;'})}</text>")
                      + "</revision></page>\n" for i, t, b in pages)
        lines += [f"{len(data)}:{i}:{escape(t)}" for i, t, _ in pages]
        data += b"damaged" if place in broken else bz2.compress(xml.encode())
    (folder / f"{name}-multistream1.xml-p1.bz2").write_bytes(data + bz2.compress(b"</mediawiki>"))
    (folder / f"{name}-multistream-index1.txt-p1.bz2").write_bytes(bz2.compress("\n".join(lines).encode()))


def test_selected_pages_and_no_other_blocks(spark, tmp_path):
    folder = tmp_path / "a dump"
    folder.mkdir()
    odd = " \r\n é 😀 <ref>&amp;</ref>\n"
    write_dump(folder, "one", [[(1, "A: b & <c>", odd), (2, "Other", "x")], [(3, "Never", "x")], [(1, "A: b & <c>", odd), (4, "Empty", None)]], broken=[1])
    write_dump(folder, "two", [[(5, "Long", "word " * 1_000_000)], [(6, "Never too", "x")]], broken=[1])
    index = read_index(spark, str(folder))
    assert index.count() == 7 and index.filter("page_id = 1").first().title == "A: b & <c>"

    pages = read_indexed_pages(index.filter("page_id IN (1, 4, 5)"), blocks_per_task=1).collect()
    assert sorted(tuple(p) for p in pages) == [(1, "A: b & <c>", 0, odd)] * 2 + [(4, "Empty", 0, ""), (5, "Long", 0, "word " * 1_000_000)]

    selected = spark.createDataFrame([("http://pt.dbpedia.org/resource/Empty",)] * 2, "iri string")
    assert [p.page_id for p in read_selected_pages(spark, str(folder), selected).collect()] == [4]
    assert read_selected_pages(spark, str(folder), selected.limit(0)).count() == 0
