"""CLI entry point for ``python -m coursekeep`` and ``spark-submit``."""

from coursekeep.cli import main

if __name__ == "__main__":
    main()
