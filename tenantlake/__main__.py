"""CLI entry point for ``python -m tenantlake`` and ``spark-submit``."""

import sys

from tenantlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
