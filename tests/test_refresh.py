"""The incremental corpus refresh equals rebuilding the corpus from the merged page table."""

from __future__ import annotations

from nerforge.operators.edits import merge_page_edits
from nerforge.plans import jobs
from nerforge.plans.corpus import build_corpus
from nerforge.plans.inputs import Inputs
from tests.compare import rows_of


def test_refresh_equals_full_rebuild(spark, data_dir):
    for folder in ("odd", "sf0.001"):
        path = f"{data_dir}/{folder}"
        refreshed = jobs.incremental_corpus_refresh(spark, path)
        inp = Inputs(spark, path)
        merged = merge_page_edits(inp.pages(), inp.edits())
        full = build_corpus(merged, inp.types, inp.redirects, inp.links, inp.topics, inp.language)
        assert rows_of(refreshed.toPandas(), refreshed.columns) == rows_of(full.toPandas(), refreshed.columns)
