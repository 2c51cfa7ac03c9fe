"""CLI entry point for ``python -m riskframe`` and spark-submit."""

from riskframe.cli import main

main()
