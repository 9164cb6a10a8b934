"""CLI entry point for ``python -m pricesift`` and ``spark-submit``."""

from pricesift.cli import main

if __name__ == "__main__":
    main()
