"""Predefined queries. Each takes a SparkSession and a raw data directory, and returns a DataFrame.

Queries that write results take an ``output`` directory, which defaults to a new directory on shared
storage. For very wide output tables, the query returns an overview instead: see
:mod:`riskweave.queries.overviews`.

The ``sql`` directory contains single-node DuckDB reference implementations of many queries. The
tests validate the query results against them.
"""
