"""`python -m flowline.llm`: every corpus job as a command."""

import sys

from flowline.cli import main
from flowline.llm import jobs
from flowline.registry import discover_jobs

if __name__ == "__main__":
    sys.exit(main(functions=discover_jobs(jobs)))
