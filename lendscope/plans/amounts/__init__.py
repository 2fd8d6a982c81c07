"""Analysis of the distribution of loan amounts."""
