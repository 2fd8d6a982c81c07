"""CLI entry point for text queries: ``python -m lendscope.llm QUERY DATA``."""

from lendscope import llm
from lendscope.catalog import get_module_queries
from lendscope.cli import main
from lendscope.llm import queries

if __name__ == "__main__":
    main(queries=get_module_queries(queries), package=llm)
