"""CLI entry point: run `python -m flowline`, or pass this file to `spark-submit`."""

import sys

from flowline.cli import main

if __name__ == "__main__":
    sys.exit(main())
