"""CLI entry point for ``python -m tabcluster`` and ``spark-submit``."""

from tabcluster.cli import main

main()
