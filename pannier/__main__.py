"""Entry point for ``python -m pannier`` and ``spark-submit``."""

import sys

from pannier.cli import main

if __name__ == "__main__":
    sys.exit(main())
