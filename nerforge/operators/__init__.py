"""Relational steps of the corpus job and its audits, as DataFrame -> DataFrame functions."""
