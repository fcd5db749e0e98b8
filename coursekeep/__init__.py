"""Spark jobs that load, audit and curate learning data from many vendor accounts."""
