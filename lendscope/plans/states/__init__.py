"""Analysis of funding disparities across states, cities and ZIP codes, and what drives them."""
