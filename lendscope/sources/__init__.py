"""Readers for input tables and source files, and storage for job output tables."""
