"""Entry point for ``python -m rentalscope`` and spark-submit."""

import sys

from rentalscope.cli import main

if __name__ == "__main__":
    sys.exit(main())
