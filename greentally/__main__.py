"""Entry point for `python -m greentally` and for spark-submit."""

import sys

from greentally.cli import main

if __name__ == "__main__":
    sys.exit(main())
