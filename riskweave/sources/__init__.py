"""Readers for raw tables and incoming CSV files, and storage for job output tables."""
