"""CLI entry point for ``python -m quarterhouse`` and spark-submit."""

from quarterhouse.cli import main

if __name__ == "__main__":
    main()
