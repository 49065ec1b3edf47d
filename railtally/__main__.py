"""Entry point for `python -m railtally` and spark-submit."""

import sys

from railtally.cli import main

if __name__ == "__main__":
    sys.exit(main())
