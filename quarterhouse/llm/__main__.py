"""CLI entry point for ``python -m quarterhouse.llm``: list, describe and run the corpus jobs."""

from quarterhouse.cli import main

if __name__ == "__main__":
    main(areas=["llm"])
