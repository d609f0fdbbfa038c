"""Entry point for ``python -m stayflow`` and for spark-submit."""

import sys

from stayflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
