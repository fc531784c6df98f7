"""CLI entry point for the corpus queries: ``python -m tillwise.llm``."""

import sys

from tillwise.cli import main
from tillwise.llm import queries

if __name__ == "__main__":
    sys.exit(main(commands={name: getattr(queries, name) for name in queries.__all__}))
