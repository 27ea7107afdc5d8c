"""CLI entry point for the corpus queries: `python -m roadrate.llm --help`."""

from roadrate import cli
from roadrate.llm import queries

if __name__ == "__main__":
    cli.main(known=cli.discover_commands(queries))
