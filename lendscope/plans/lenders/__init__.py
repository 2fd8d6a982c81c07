"""Analysis of lender activity and market concentration."""
