"""Entry point for ``python -m cohortlake`` and for ``spark-submit``."""

from cohortlake.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
