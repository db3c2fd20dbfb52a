"""Entry point for ``python -m cellweave`` and ``spark-submit``."""

import sys

from cellweave.cli import main

if __name__ == "__main__":
    sys.exit(main())
