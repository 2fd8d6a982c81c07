"""Data quality checks that catch issues in the loans and lookups before they affect reports."""
