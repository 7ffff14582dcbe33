"""Entry point for ``python -m fleetlens`` and ``spark-submit``."""

import sys

from fleetlens.cli import main

if __name__ == "__main__":
    sys.exit(main())
