"""nerforge: build named-entity training corpora from wiki dumps and RDF knowledge bases on Spark.

The package is a set of ``DataFrame -> DataFrame`` operators built from Spark's own
expressions, plus the jobs that chain them:

* ``sources``   read the page dump, the RDF line dumps, XML dumps and the edit feed;
                write corpus, label and token files.
* ``functions`` column expressions: title-to-IRI keying, wikitext cleaning, link parsing,
                tokenisation.
* ``operators`` the relational steps: entity dictionary, page selection over the link
                graph, mentions, annotation, sentences, name tables, edit merging,
                audits and sketches, the token tagger.
* ``plans``     end-to-end jobs over a folder of input tables.
* ``streaming`` Structured Streaming jobs over the edit feed.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
