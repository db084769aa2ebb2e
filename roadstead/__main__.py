"""CLI entry point for `python -m roadstead` and `spark-submit`."""

from roadstead.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
