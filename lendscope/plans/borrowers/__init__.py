"""Borrower analysis: owner demographics and groups of related businesses."""
