"""CLI entry point for `python -m scoreyard` and `spark-submit scoreyard/__main__.py`."""

import sys

from scoreyard.cli import main

if __name__ == "__main__":
    sys.exit(main())
