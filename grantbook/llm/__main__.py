"""CLI for the corpus entry points: ``python -m grantbook.llm COMMAND FOLDER``."""

from grantbook.cli import discover_entry_points, main
from grantbook.llm import queries

if __name__ == "__main__":
    main(functions=discover_entry_points(queries))
