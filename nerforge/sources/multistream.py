"""Wiki dumps in many bzip2 streams, read by their index.

Such a dump strings together blocks of up to 100 pages, each a bzip2 stream of its own. An index
beside it says at which byte the block of each page starts, so some pages can be read without
unpacking the rest.
"""

from __future__ import annotations

import bz2
from collections.abc import Iterator
from xml.etree.ElementTree import XMLPullParser

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nerforge.functions.iri import title_to_iri
from nerforge.session import stage

#: Compressed bytes read at a time, and characters of text handed on at a time.
CHUNK = 1 << 18
BATCH = 1 << 24

#: How the index writes characters that mean something in XML; the ampersand comes last.
ESCAPES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&#039;": "'", "&amp;": "&"}


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """(file, offset, page_id, title) for each page in the indexes of a folder.

    An index is named like its dump file, with ``-multistream-index`` for ``-multistream`` and
    ``.txt`` for ``.xml``. Its lines are ``offset:page_id:title``; a title may hold colons.
    """
    lines = spark.read.option("pathGlobFilter", "*-multistream-index*").text(folder)
    parts = F.split("value", ":", 3)
    title = parts[2]
    for escape, character in ESCAPES.items():
        title = F.replace(title, F.lit(escape), F.lit(character))
    file = F.replace(F.replace(F.col("_metadata.file_path"), F.lit("-multistream-index"), F.lit("-multistream")), F.lit(".txt"), F.lit(".xml"))
    return lines.select(file.alias("file"), parts[0].cast("long").alias("offset"), parts[1].cast("long").alias("page_id"), title.alias("title"))


def block_pages(source: pa.NativeFile, offset: int) -> Iterator[tuple[int, str, int, str]]:
    """(page_id, title, ns, body) for each page of the block that starts at a byte of an open file."""
    source.seek(offset)
    unpacked, parser = bz2.BZ2Decompressor(), XMLPullParser(["end"])
    parser.feed("<pages>")
    while not unpacked.eof:
        chunk = source.read(CHUNK)
        if not chunk:
            raise EOFError(f"the block at byte {offset} is cut off")
        parser.feed(unpacked.decompress(chunk))
        for _, element in parser.read_events():
            if element.tag == "page":
                yield int(element.findtext("id")), element.findtext("title"), int(element.findtext("ns")), element.findtext("revision/text") or ""
                element.clear()


def read_indexed_pages(index: DataFrame, blocks_per_task: int = 64) -> DataFrame:
    """(page_id, title, ns, body) of the pages that ``index`` lists, one row for each time the dump holds them.

    ``index`` holds rows of ``read_index``. Only blocks with such a page are unpacked, each
    once and in the order of the file, and one page is held at a time. A missing text reads
    as ''. Workers open the files themselves, by any address that pyarrow knows.
    """
    blocks = stage(index.groupBy("file", "offset").agg(F.collect_set("page_id").alias("wanted")), "dump-blocks")
    tasks = -(-blocks.count() // blocks_per_task) or 1

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "title", "ns", "body"]
        types = [pa.int64(), pa.string(), pa.int32(), pa.string()]
        rows, size, opened, source = [], 0, None, None

        def batch() -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        for block in (block for part in batches for block in part.to_pylist()):
            if block["file"] != opened:
                store, path = fs.FileSystem.from_uri(block["file"])
                opened, source = block["file"], store.open_input_file(path)
            wanted = set(block["wanted"])
            for page in block_pages(source, block["offset"]):
                if page[0] in wanted:
                    rows.append(page)
                    size += len(page[3])
                if size > BATCH:
                    yield batch()
                    rows, size = [], 0
        yield batch()

    # A fixed number of tasks: the rows are few and small, but each stands for much work.
    return (blocks.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
            .mapInArrow(read, "page_id long, title string, ns int, body string"))


def read_selected_pages(spark: SparkSession, folder: str, selected: DataFrame, language: str = "pt") -> DataFrame:
    """The pages of an indexed dump whose resource IRI is among ``selected`` (an ``iri`` column)."""
    index = read_index(spark, folder).withColumn("iri", title_to_iri(F.col("title"), language))
    return read_indexed_pages(index.join(selected.select("iri"), "iri", "left_semi"))
