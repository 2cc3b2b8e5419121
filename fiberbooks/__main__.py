"""Entry point for `python -m fiberbooks` and for spark-submit."""

import sys

from fiberbooks.cli import main

if __name__ == "__main__":
    sys.exit(main())
