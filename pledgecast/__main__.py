"""CLI entry point: run `python -m pledgecast`, or pass this file to `spark-submit`."""

from pledgecast.cli import main

if __name__ == "__main__":
    main()
