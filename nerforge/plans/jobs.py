"""Jobs over a folder of input tables: each takes (spark, folder) and returns a DataFrame.

Every job reads whole tables and lets Catalyst prune columns and push filters into the
parquet scans. Jobs that produce files (quarantines, the dictionary table, label files,
the gazetteer) write them to a fresh folder under the session's shared checkpoint folder
and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nerforge.operators import articles as art
from nerforge.operators import entities as ent
from nerforge.operators import mentions as men
from nerforge.operators import names as nam
from nerforge.operators import selection as sel
from nerforge.operators import sentences as sen
from nerforge.operators import sketches, edits as edt
from nerforge.plans.corpus import corpus_parts, selection
from nerforge.plans.inputs import DUMPS, Inputs
from nerforge.session import stage, work_path
from nerforge.sources import triples as trp
from nerforge.sources.sinks import write_corpus

LANGUAGE = "pt"


def _inputs(spark: SparkSession, folder: str) -> Inputs:
    return Inputs(spark, folder, LANGUAGE)


def _parse_with_quarantine(spark: SparkSession, folder: str, dump: str) -> DataFrame:
    inp = _inputs(spark, folder)
    lines = inp.lines(dump)
    trp.quarantine(lines, work_path(spark, f"quarantine-{dump}"))
    return trp.parse_triples(lines)


# ---------------------------------------------------------------- RDF dumps


def parse_type_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted instance-type lines as triples; malformed lines go to a quarantine table."""
    return _parse_with_quarantine(spark, folder, "type_lines")


def parse_redirect_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted redirect lines as triples; malformed lines go to a quarantine table."""
    return _parse_with_quarantine(spark, folder, "redirect_lines")


def parse_link_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted page-link lines as triples; malformed lines go to a quarantine table."""
    return _parse_with_quarantine(spark, folder, "link_lines")


def parse_topic_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted primary-topic lines as triples; malformed lines go to a quarantine table."""
    return _parse_with_quarantine(spark, folder, "topic_lines")


def malformed_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every malformed line of the four dumps, with its dump and field count."""
    inp = _inputs(spark, folder)
    parts = [trp.malformed_lines(inp.lines(d)).select(F.lit(d).alias("dump"), "line_no", "line", "fields")
             for d in DUMPS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dump_line_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per dump: lines, comments, blanks, accepted, malformed and distinct accepted triples."""
    inp = _inputs(spark, folder)
    parts = [trp.line_profile(inp.lines(d), d) for d in DUMPS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- dictionary


def typed_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Entities typed Person, Organisation or Place, without subclass reasoning."""
    return ent.typed_entities(_inputs(spark, folder).types)


def typed_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Redirect aliases with the classes of their targets, one hop."""
    inp = _inputs(spark, folder)
    return ent.typed_aliases(inp.redirects, ent.typed_entities(inp.types))


def entity_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """The redirect-aware dictionary, written as a parquet table for later jobs."""
    inp = _inputs(spark, folder)
    path = work_path(spark, "entity-dictionary")
    ent.build_dictionary(inp.types, inp.redirects).write.parquet(path)
    return spark.read.parquet(path)


def resolve_redirect_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Final target and hop count of every redirect alias; cycles flagged."""
    return ent.resolve_redirect_chains(_inputs(spark, folder).redirects)


def closure_entity_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary in which every alias along a chain takes its final target's classes."""
    inp = _inputs(spark, folder)
    return ent.closure_dictionary(inp.types, inp.redirects)


def multi_class_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Entities the dictionary gives two or more classes."""
    inp = _inputs(spark, folder)
    return ent.multi_class_entities(ent.build_dictionary(inp.types, inp.redirects), inp.redirects)


def aliases_per_entity(spark: SparkSession, folder: str) -> DataFrame:
    """Redirect aliases of each typed entity."""
    inp = _inputs(spark, folder)
    return ent.aliases_per_entity(inp.types, inp.redirects)


# ---------------------------------------------------------------- selection


def primary_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Resources with a Wikipedia page."""
    return sel.primary_topics(_inputs(spark, folder).topics)


def linked_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct classes of the dictionary entities each page links to."""
    inp = _inputs(spark, folder)
    return sel.linked_classes(inp.links, ent.build_dictionary(inp.types, inp.redirects))


def selected_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages linking a dictionary entity and having a primary-topic row."""
    inp = _inputs(spark, folder)
    return selection(inp.types, inp.redirects, inp.links, inp.topics)


# ---------------------------------------------------------------- articles


def read_article_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Title and wikitext of every stored page, as stored."""
    return _inputs(spark, folder).pages().select("title", "body")


def drop_redirect_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Pages whose body does not start with '#REDIRECT' or '#Redirect'."""
    return art.drop_redirects(_inputs(spark, folder).pages()).select("title", "body")


def _articles(inp: Inputs, keep=("page_id",)) -> DataFrame:
    return art.key_articles(art.drop_redirects(inp.pages()), inp.language, keep=keep)


def key_articles_by_iri(spark: SparkSession, folder: str) -> DataFrame:
    """Non-redirect articles keyed by resource IRI."""
    return _articles(_inputs(spark, folder), keep=()).select("iri", "body")


def _selected_articles(inp: Inputs, keep=("page_id",)) -> DataFrame:
    return sel.select_articles(_articles(inp, keep),
                               selection(inp.types, inp.redirects, inp.links, inp.topics))


def select_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Articles whose IRI is a selected page."""
    return _selected_articles(_inputs(spark, folder), keep=()).select("iri", "body")


def articles_from_indexed_dump(spark: SparkSession, folder: str, dump: str) -> DataFrame:
    """Selected articles (iri, body) read from the indexed dump in the folder ``dump``; other blocks stay packed."""
    from nerforge.sources.multistream import read_selected_pages
    inp = _inputs(spark, folder)
    pages = read_selected_pages(spark, dump, selection(inp.types, inp.redirects, inp.links, inp.topics), inp.language)
    return art.key_articles(art.drop_redirects(pages), inp.language)


def strip_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-null body with template spans removed by the non-nesting rule."""
    return art.strip_article_templates(_inputs(spark, folder).pages())


def render_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Selected articles rendered to prose with link markers: (iri, page_id, text)."""
    inp = _inputs(spark, folder)
    return art.render_articles(_selected_articles(inp), inp.language).select("iri", "page_id", "text")


def drop_empty_renders(spark: SparkSession, folder: str) -> DataFrame:
    """Rendered selected articles that are non-empty and not still redirects."""
    return art.drop_empty(render_articles(spark, folder))


def infobox_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Parameter and value pairs of each article's infoboxes."""
    from nerforge.operators import infoboxes
    return infoboxes.infobox_facts(infoboxes.article_infoboxes(_articles(_inputs(spark, folder))))


def classes_from_infoboxes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes for articles that the dictionary has none for, learnt from their infobox templates."""
    from nerforge.operators import infoboxes
    inp = _inputs(spark, folder)
    boxes = stage(infoboxes.article_infoboxes(_articles(inp)).drop("facts"), "infoboxes")
    return infoboxes.classes_from_infoboxes(boxes, ent.build_dictionary(inp.types, inp.redirects))


def infobox_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Articles whose infobox template contradicts their dictionary classes."""
    from nerforge.operators import infoboxes
    inp = _inputs(spark, folder)
    boxes = stage(infoboxes.article_infoboxes(_articles(inp)).drop("facts"), "infoboxes")
    return infoboxes.infobox_conflicts(boxes, ent.build_dictionary(inp.types, inp.redirects))


# ---------------------------------------------------------------- mentions


def _mentions(inp: Inputs, filtered: bool = False) -> DataFrame:
    articles = _selected_articles(inp, keep=()) if filtered else _articles(inp, keep=())
    return men.extract_mentions(articles, inp.language)


def _typed(inp: Inputs, filtered: bool = False) -> DataFrame:
    return men.type_mentions(_mentions(inp, filtered), ent.build_dictionary(inp.types, inp.redirects))


def extract_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (form, entity) links per non-redirect article row."""
    return _mentions(_inputs(spark, folder))


def type_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Mentions with every dictionary class of their entity."""
    return _typed(_inputs(spark, folder))


def typed_mentions_per_article(spark: SparkSession, folder: str) -> DataFrame:
    """The Person, Organisation and Place mentions of each article, filter off."""
    return _typed(_inputs(spark, folder))


def group_replacements(spark: SparkSession, folder: str) -> DataFrame:
    """Per article, its typed mentions ordered longest class name first."""
    return men.group_replacements(_typed(_inputs(spark, folder)))


def _parts(spark: SparkSession, folder: str, filtered: bool = True, keep: str = "last"):
    inp = _inputs(spark, folder)
    return corpus_parts(inp.pages(), inp.types, inp.redirects, inp.links if filtered else None,
                        inp.topics if filtered else None, inp.language, filtered, keep)


def annotate_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Selected articles with typed mentions rewritten to <[form|Class]> markers."""
    parts = _parts(spark, folder)
    return sen.finished(men.annotate_articles(parts.rendered, parts.typed))


def unlink_remaining_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Annotated articles with every leftover link marker reduced to its form."""
    return sen.finished(_parts(spark, folder).annotated)


def tag_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Annotated articles with typed markers turned into braced, class-suffixed spans."""
    return sen.finished(sen.tag_articles(_parts(spark, folder).annotated))


def split_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Tagged articles exploded into numbered sentences."""
    return sen.finished(sen.split_sentences(sen.tag_articles(_parts(spark, folder).annotated)), "sentence")


def entity_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Every sentence holding a tagged span (the 'all' mode of the corpus)."""
    return sen.entity_sentences(sen.split_sentences(sen.tag_articles(_parts(spark, folder).annotated)))


def build_ner_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Main job: last tagged sentence per selected article, filter on; also written as text."""
    corpus = stage(_parts(spark, folder, True, "last").corpus, "corpus")
    write_corpus(corpus, work_path(spark, "corpus-text"), LANGUAGE)
    return corpus


def build_ner_corpus_unfiltered(spark: SparkSession, folder: str) -> DataFrame:
    """Main job with the link-graph filter off."""
    return _parts(spark, folder, False, "last").corpus


def build_ner_corpus_all_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Main job keeping every sentence with a tagged span."""
    return _parts(spark, folder, True, "all").corpus


def label_repeated_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every sentence with a tagged span, later unlinked occurrences of linked names tagged too."""
    from nerforge.operators.repeats import label_repeated_names as repeated
    parts = _parts(spark, folder)
    marked = repeated(men.annotate_articles(parts.rendered, parts.typed))
    return sen.select_sentences(sen.tag_articles(men.unlink_remaining(marked)), "all")


def export_token_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Token training rows of the corpus (every entity sentence), written as TSV files."""
    from nerforge.sources.sinks import write_token_labels
    rows = stage(sen.token_rows(build_ner_corpus_all_sentences(spark, folder)), "token-rows")
    write_token_labels(rows, work_path(spark, "token-labels"))
    return rows


def corpus_sentence_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """How many corpus sentences, and spans of each class, have how many tokens."""
    return sen.sentence_lengths(build_ner_corpus_all_sentences(spark, folder))


def corpus_class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Entity sentences and entity tokens per class in the finished corpus."""
    return sen.class_balance(build_ner_corpus_all_sentences(spark, folder))


# ---------------------------------------------------------------- names


def alternative_names(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (entity, form) over all article mentions, filter off."""
    return nam.alternative_names(_mentions(_inputs(spark, folder)))


def name_sense_shares(spark: SparkSession, folder: str) -> DataFrame:
    """How often each link text means each target, with the target's classes."""
    inp = _inputs(spark, folder)
    return nam.name_sense_shares(_mentions(inp), ent.build_dictionary(inp.types, inp.redirects))


def missing_links(spark: SparkSession, folder: str) -> DataFrame:
    """Names in the plain text of each article that other articles link, as suggestions for editors."""
    from nerforge.operators import missing_links as mis
    inp = _inputs(spark, folder)
    articles = _articles(inp).dropDuplicates(["page_id"])
    return mis.missing_links(stage(art.render_articles(articles, inp.language), "rendered"))


def resolve_ambiguous_names(spark: SparkSession, folder: str) -> DataFrame:
    """Which entity each ambiguous link text means, judged by the article's other links."""
    from nerforge.operators import senses
    return senses.resolve_ambiguous_names(_mentions(_inputs(spark, folder)))


def name_changes_from_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Names that more or fewer pages mention after the edit feed than before it."""
    inp = _inputs(spark, folder)
    pages, changed = inp.pages(), inp.edits().select("page_id").distinct()
    mentions = lambda rows: men.extract_mentions(art.key_articles(art.drop_redirects(rows), LANGUAGE, keep=("page_id",)), LANGUAGE, keep=("page_id",))
    touched = pages.join(changed, "page_id", "left_semi")
    return nam.name_changes(mentions(pages), mentions(touched), mentions(edt.merge_page_edits(touched, inp.edits())))


def gazetteer(spark: SparkSession, folder: str) -> DataFrame:
    """Each alternative name with every entity and class it can denote, filter off."""
    inp = _inputs(spark, folder)
    return nam.gazetteer(nam.alternative_names(_mentions(inp)), ent.build_dictionary(inp.types, inp.redirects))


def export_alternative_names(spark: SparkSession, folder: str) -> DataFrame:
    """Label lines of the selected articles' names, sorted, written as one text file."""
    from nerforge.sources.sinks import write_labels
    names = nam.alternative_names(_mentions(_inputs(spark, folder), filtered=True))
    path = work_path(spark, "alt-names")
    write_labels(names, path)
    return spark.read.text(path).withColumnRenamed("value", "line")


def export_gazetteer(spark: SparkSession, folder: str) -> DataFrame:
    """Gazetteer of the selected articles' names, written as a parquet table."""
    inp = _inputs(spark, folder)
    names = nam.alternative_names(_mentions(inp, filtered=True))
    path = work_path(spark, "gazetteer")
    nam.gazetteer(names, ent.build_dictionary(inp.types, inp.redirects)).write.parquet(path)
    return spark.read.parquet(path)


def mention_counts_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Typed mentions, articles and distinct entities per class."""
    return nam.mention_counts_by_class(_typed(_inputs(spark, folder)))


def ambiguous_names(spark: SparkSession, folder: str) -> DataFrame:
    """Forms that can denote more than one typed entity or class."""
    return nam.ambiguous_names(_typed(_inputs(spark, folder)))


def entity_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of typed entities mentioned in the same article, with their article count."""
    from nerforge.operators.reports import entity_cooccurrence as cooccurrence
    return cooccurrence(_typed(_inputs(spark, folder)))


# ---------------------------------------------------------------- link graph audits


def link_degree_per_page(spark: SparkSession, folder: str) -> DataFrame:
    """Out-links, distinct targets and distinct linking pages per IRI of the link dump."""
    from nerforge.operators.reports import link_degree
    return link_degree(_inputs(spark, folder).links)


def top_linked_entities(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 dictionary entities linked from the most distinct pages."""
    from nerforge.operators.reports import top_linked_entities as top
    inp = _inputs(spark, folder)
    return top(inp.links, ent.build_dictionary(inp.types, inp.redirects), 100)


def untyped_link_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Link targets with no dictionary class, with linking pages and lines."""
    from nerforge.operators.reports import untyped_link_targets as untyped
    inp = _inputs(spark, folder)
    return untyped(inp.links, ent.build_dictionary(inp.types, inp.redirects))


def dangling_link_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Link targets that match no page title."""
    from nerforge.operators.reports import dangling_link_targets as dangling
    inp = _inputs(spark, folder)
    return dangling(inp.links, inp.pages(), inp.language)


def entity_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Importance of every resource in the link dump, links to aliases counting for their targets."""
    from nerforge.operators.importance import page_rank, resolved_links
    inp = _inputs(spark, folder)
    return page_rank(resolved_links(inp.links, ent.resolve_redirect_chains(inp.redirects)))


def red_link_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Link targets without a page, by linking articles, each with a class guessed from its names."""
    from nerforge.operators.red_links import red_link_articles as red_links
    inp = _inputs(spark, folder)
    return red_links(_mentions(inp), inp.pages(), ent.build_dictionary(inp.types, inp.redirects), inp.language)


def link_dump_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per article: targets in both the wikitext and the link dump, and in only one."""
    from nerforge.operators.reports import link_dump_drift as drift
    inp = _inputs(spark, folder)
    return drift(_articles(inp, keep=()), inp.links, inp.language)


def iri_spelling_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """IRIs that differ from another only by percent-encoding."""
    from nerforge.operators.reports import spelling_mismatches
    inp = _inputs(spark, folder)
    return spelling_mismatches([inp.triples(d) for d in DUMPS], "http://pt.dbpedia.org/resource/")


def selection_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts at each stage of dictionary building and article selection."""
    from nerforge.operators.reports import selection_funnel as funnel
    inp = _inputs(spark, folder)
    return funnel(inp.types, inp.redirects, inp.links, inp.topics, inp.pages(), inp.language)


def duplicate_page_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Pages stored more than once, and whether the copies are identical."""
    return art.duplicate_page_rows(_inputs(spark, folder).pages())


def title_iri_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct titles that share a resource IRI."""
    return art.title_iri_collisions(_inputs(spark, folder).pages(), LANGUAGE)


def redirect_prefix_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Redirect-looking pages that pass the exact-prefix filter."""
    return art.redirect_prefix_audit(_inputs(spark, folder).pages())


# ---------------------------------------------------------------- sketches and samples


def approx_forms_per_entity(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct link texts per linked target."""
    return sketches.forms_per_entity(_mentions(_inputs(spark, folder)))


def approx_top_link_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Targets holding at least 0.1% of all accepted link lines."""
    return sketches.heavy_link_targets(_inputs(spark, folder).links, 0.001)


def approx_distinct_pages_per_class(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct linking pages per dictionary class."""
    inp = _inputs(spark, folder)
    return sketches.approx_pages_per_class(inp.links, ent.build_dictionary(inp.types, inp.redirects))


def sample_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Reproducible one-in-a-hundred Bernoulli sample of non-redirect article rows."""
    pages = art.drop_redirects(_inputs(spark, folder).pages())
    return sketches.bernoulli_sample(pages, "page_id", 0.01, seed=7).select("page_id", "title", "body")


# ---------------------------------------------------------------- edit feed


def merge_page_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Latest revision of every page after applying the edit feed, deletes removed."""
    inp = _inputs(spark, folder)
    return edt.merge_page_edits(inp.pages(), inp.edits())


def late_edit_report(spark: SparkSession, folder: str) -> DataFrame:
    """Changes that arrived more than a day after their event time."""
    return edt.late_edits(_inputs(spark, folder).edits(), 86400)


def edit_base_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Changes that were not made on the version of their page just before them."""
    inp = _inputs(spark, folder)
    return edt.edit_base_audit(inp.pages(), inp.edits(), spark.read.parquet(inp.path("edit_parents")))


# ---------------------------------------------------------------- edit feed as a stream


def _stream_paths(spark: SparkSession, name: str) -> tuple[str, str]:
    base = work_path(spark, name)
    return f"{base}/table", f"{base}/checkpoint"


def stream_dedup_edits(spark: SparkSession, folder: str) -> DataFrame:
    """The edit feed read as a stream, each change written once."""
    from nerforge.streaming.edits import run_dedup_edits
    out, ckpt = _stream_paths(spark, "stream-dedup-edits")
    return run_dedup_edits(spark, _inputs(spark, folder).path("page_edits"), out, ckpt)


def stream_edits_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct changes and pages per event-time hour and op, 30 days of lateness allowed."""
    from nerforge.streaming.edits import run_edits_per_hour
    out, ckpt = _stream_paths(spark, "stream-edits-per-hour")
    return run_edits_per_hour(spark, _inputs(spark, folder).path("page_edits"), out, ckpt)


def stream_latest_page_state(spark: SparkSession, folder: str) -> DataFrame:
    """The page table kept current by the streamed feed, on top of the dump."""
    from nerforge.streaming.edits import run_latest_page_state
    inp = _inputs(spark, folder)
    out, ckpt = _stream_paths(spark, "stream-page-state")
    return run_latest_page_state(spark, inp.pages(), inp.path("page_edits"), out, ckpt)


def compact_page_state(spark: SparkSession, folder: str) -> DataFrame:
    """The live page table after the streamed feed, its versions folded into a snapshot."""
    from nerforge.streaming.edits import compact_page_state as compact
    from nerforge.streaming.edits import live_page_state, run_latest_page_state
    inp = _inputs(spark, folder)
    out, ckpt = _stream_paths(spark, "stream-page-state")
    run_latest_page_state(spark, inp.pages(), inp.path("page_edits"), out, ckpt)
    compact(spark, inp.pages(), out)
    return live_page_state(spark, inp.pages(), out)


def stream_edit_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Typed mentions of each new revision as the feed streams in."""
    from nerforge.streaming.edits import run_edit_mentions
    inp = _inputs(spark, folder)
    out, ckpt = _stream_paths(spark, "stream-edit-mentions")
    # Written once, so that no micro-batch reads the dumps again.
    dictionary = stage(ent.build_dictionary(inp.types, inp.redirects), "entity-dictionary")
    return run_edit_mentions(spark, dictionary, inp.path("page_edits"), out, ckpt, inp.language)


def stream_selected_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The page selection after the streamed edit feed."""
    from nerforge.streaming.selection import current_selection, run_selection
    inp = _inputs(spark, folder)
    out, ckpt = _stream_paths(spark, "stream-selected-pages")
    dictionary = stage(ent.build_dictionary(inp.types, inp.redirects), "entity-dictionary")
    changes = run_selection(spark, dictionary, inp.path("page_edits"), out, ckpt, inp.language)
    return current_selection(selection(inp.types, inp.redirects, inp.links, inp.topics), inp.pages(), changes, dictionary, inp.language)


def incremental_corpus_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus of the page table refreshed with the edit feed, only changed pages rebuilt.

    The corpus before the feed is built from the page dump (one row per page_id) and
    written once; the refresh then replaces the sentences of changed pages and removes
    deleted ones.
    """
    from nerforge.plans.corpus import build_corpus, refresh_corpus
    inp = _inputs(spark, folder)
    pages = inp.pages().dropDuplicates(["page_id"])
    before = build_corpus(pages, inp.types, inp.redirects, inp.links, inp.topics, inp.language)
    path = work_path(spark, "corpus-before-feed")
    before.write.parquet(path)
    return refresh_corpus(spark.read.parquet(path), inp.pages(), inp.edits(), inp.types,
                          inp.redirects, inp.links, inp.topics, inp.language)


# ---------------------------------------------------------------- tagger


def _training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Token rows of every entity sentence of the corpus, stored copies of a page once."""
    return stage(sen.token_rows(sen.distinct_sentences(build_ner_corpus_all_sentences(spark, folder))), "token-rows")


def _tagger(rows: DataFrame, model_path: str | None):
    """The saved tagger of a path, or one trained on the rows outside the held-out share."""
    from nerforge.operators.tagger import PipelineModel, held_out, train_tagger
    return PipelineModel.load(model_path) if model_path else train_tagger(rows.filter(~held_out(rows)))


def train_ner_tagger(spark: SparkSession, folder: str) -> DataFrame:
    """Train the tagger on the corpus token rows outside the held-out share; the model is
    saved under the shared folder. Returns (label, train_tokens, model_path)."""
    from nerforge.operators.tagger import held_out
    rows = _training_rows(spark, folder)
    path = work_path(spark, "ner-tagger")
    _tagger(rows, None).write().save(path)
    return (rows.filter(~held_out(rows)).groupBy("label").agg(F.count(F.lit(1)).alias("train_tokens"))
            .withColumn("model_path", F.lit(path)))


def _outside_articles(inp: Inputs) -> DataFrame:
    """Articles that the link-graph selection leaves out of the corpus, stored copies once."""
    selected = selection(inp.types, inp.redirects, inp.links, inp.topics)
    return _articles(inp).dropDuplicates(["page_id"]).join(selected, "iri", "left_anti")


def _plain_tokens(rendered: DataFrame) -> DataFrame:
    """(iri, page_id, sentence_no, token_no, token) of rendered articles, links as plain text."""
    from nerforge.functions.tokens import sentences
    from nerforge.functions.wikitext import final_text, unlink
    split = rendered.select("iri", "page_id", F.posexplode(sentences(final_text(unlink(F.col("text"))))).alias("pos", "s"))
    tokens = split.select("iri", "page_id", (F.col("pos") + 1).cast("int").alias("sentence_no"), F.posexplode(F.split("s", " ")).alias("tpos", "token"))
    return tokens.select("iri", "page_id", "sentence_no", (F.col("tpos") + 1).cast("int").alias("token_no"), "token")


def tag_sentences_with_model(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Tokens of sentences of articles outside the corpus with the tagger's label.

    ``model_path`` names a saved tagger; without it one is trained first.

    Outside the corpus are the non-redirect articles the link-graph selection leaves
    out; they are rendered, their link markers reduced to text, split into sentences
    and tagged: (iri, page_id, sentence_no, token_no, token, predicted).
    """
    from nerforge.operators.tagger import apply_tagger
    model = _tagger(None if model_path else _training_rows(spark, folder), model_path)
    return apply_tagger(model, _plain_tokens(art.render_articles(_outside_articles(_inputs(spark, folder)), LANGUAGE)))


def tagger_vs_dictionary(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """How often the tagger's labels agree with the dictionary where articles outside the corpus link typed entities.

    ``model_path`` names a saved tagger; without it one is trained first.
    """
    from nerforge.operators.tagger import apply_tagger
    from nerforge.operators.tagger_check import tagger_agreement
    inp = _inputs(spark, folder)
    model = _tagger(None if model_path else _training_rows(spark, folder), model_path)
    outside = stage(_outside_articles(inp), "outside-articles")
    rendered = stage(art.render_articles(outside, inp.language), "outside-text")
    typed = men.type_mentions(men.extract_mentions(outside, inp.language), ent.build_dictionary(inp.types, inp.redirects))
    return tagger_agreement(typed, rendered, apply_tagger(model, _plain_tokens(rendered)))


def evaluate_ner_tagger(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Per-class token precision, recall and F1 of the tagger on held-out corpus sentences.

    ``model_path`` names a saved tagger; without it one is trained first.
    """
    from nerforge.operators.tagger import apply_tagger, confusion, evaluate_confusion, held_out
    rows = _training_rows(spark, folder)
    model = _tagger(rows, model_path)
    test = rows.filter(held_out(rows))
    predicted = apply_tagger(model, test.drop("label"))
    path = work_path(spark, "tagger-confusion")
    confusion(test, predicted).write.parquet(path)
    table = spark.read.parquet(path)
    return evaluate_confusion(table)
