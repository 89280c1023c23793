"""Readers for the input tables and CSV exports, and writers for GEXF and reports."""
