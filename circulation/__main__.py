"""CLI entry point for `python -m circulation` and `spark-submit`."""

from circulation.cli import main

if __name__ == "__main__":
    main()
