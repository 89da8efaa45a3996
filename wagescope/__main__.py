"""Entry point for ``python -m wagescope`` and ``spark-submit``."""

import sys

from wagescope.cli import main

if __name__ == "__main__":
    sys.exit(main())
