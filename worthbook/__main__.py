"""Entry point for ``spark-submit`` and ``python -m worthbook``."""

import sys

from worthbook.jobs.cli import main

if __name__ == "__main__":
    sys.exit(main())
