"""CLI entry point. Run with `python -m gripewatch`, or pass this file to spark-submit."""

from gripewatch.cli import main

main()
