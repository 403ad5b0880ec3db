"""CLI entry point for `python -m plyworks` and `spark-submit`."""

from plyworks.cli import main

if __name__ == "__main__":
    main()
