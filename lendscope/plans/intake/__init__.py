"""CSV ingestion into typed tables, and loan exports."""
