"""CLI entry point for ``python -m verdigrid`` and ``spark-submit``."""

from verdigrid.cli import main

if __name__ == "__main__":
    main()
