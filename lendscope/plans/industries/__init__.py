"""Analysis of loan counts, amounts and jobs across the industry hierarchy."""
