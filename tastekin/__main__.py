"""CLI entry point for ``python -m tastekin`` and spark-submit."""

from tastekin.cli import main

if __name__ == "__main__":
    main()
