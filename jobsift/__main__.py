"""CLI entry point for `python -m jobsift` and spark-submit."""

import sys

from jobsift.cli import main

if __name__ == "__main__":
    sys.exit(main())
