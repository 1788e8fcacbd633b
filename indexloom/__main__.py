"""CLI entry point: `python -m indexloom`, or `spark-submit indexloom/__main__.py`."""

from indexloom.cli import main

if __name__ == "__main__":
    main()
