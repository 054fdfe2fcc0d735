"""CLI entry point for ``python -m salesmart`` and ``spark-submit``."""

from salesmart.cli import main

if __name__ == "__main__":
    main()
