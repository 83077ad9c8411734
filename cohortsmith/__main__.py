"""Entry point for ``python -m cohortsmith`` and ``spark-submit``."""

from cohortsmith.cli import main

if __name__ == "__main__":
    main()
