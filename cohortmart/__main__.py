"""Entry point for `python -m cohortmart` and spark-submit."""

import sys

from cohortmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
