"""CLI entry point for ``python -m floorledger`` and ``spark-submit floorledger/__main__.py``."""

import sys

from floorledger.cli import main

sys.exit(main())
