"""Run with ``python -m pointshoal``, or pass this file to ``spark-submit``."""

import sys

from pointshoal.cli import main

if __name__ == "__main__":
    sys.exit(main())
