"""CLI entry point for ``python -m meterloom`` and ``spark-submit``."""

from meterloom.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
