"""CLI entry point. Run `python -m topicsieve` or pass this file to `spark-submit`."""

from topicsieve.cli import main

if __name__ == "__main__":
    main()
