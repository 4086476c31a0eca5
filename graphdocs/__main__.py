"""Entry point for ``python -m graphdocs`` and ``spark-submit``."""

import sys

from graphdocs.cli import main

if __name__ == "__main__":
    sys.exit(main())
