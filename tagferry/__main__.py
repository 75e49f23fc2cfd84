"""CLI entry point for `python -m tagferry` and `spark-submit`."""

import sys

from tagferry.cli import main

if __name__ == "__main__":
    sys.exit(main())
