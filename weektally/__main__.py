"""Entry point for running the package with ``python -m weektally`` or ``spark-submit``."""

from weektally.cli import main

if __name__ == "__main__":
    main()
