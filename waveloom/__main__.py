"""Entry point for ``python -m waveloom`` and ``spark-submit``."""

import sys

from waveloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
