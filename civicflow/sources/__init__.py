"""Readers for the landing inputs: stored Parquet tables, the wide CSV export
and the pages of the paged JSON feed."""
