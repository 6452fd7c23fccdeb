"""Entry point for `python -m salelens` and spark-submit."""

import sys

from salelens.cli import main

if __name__ == "__main__":
    sys.exit(main())
