"""Readers and writers: RDF line dumps, page dumps (parquet, SequenceFile, XML), edit feed, sinks."""
