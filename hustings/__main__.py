"""CLI entry point for ``python -m hustings`` and ``spark-submit``."""

from hustings.cli import main

if __name__ == "__main__":
    main()
