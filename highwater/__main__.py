"""Entry point for `python -m highwater` and spark-submit."""

import sys

from highwater.cli import main

if __name__ == "__main__":
    sys.exit(main())
