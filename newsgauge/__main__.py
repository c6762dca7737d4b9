"""Entry point for ``python -m newsgauge`` and spark-submit."""

from newsgauge.cli import main

if __name__ == "__main__":
    main()
