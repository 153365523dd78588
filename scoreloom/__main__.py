"""CLI entry point for ``python -m scoreloom`` and ``spark-submit scoreloom/__main__.py``."""

from scoreloom.cli import main

if __name__ == "__main__":
    main()
