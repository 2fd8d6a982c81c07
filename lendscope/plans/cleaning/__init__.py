"""Jobs that build the cleaned loan table and report on excluded records."""
