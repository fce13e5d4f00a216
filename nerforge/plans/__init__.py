"""End-to-end jobs: the corpus job and one job per report, over a folder of input tables."""
