"""Command-line entry point for corpus jobs: ``python -m stayscope.llm JOB --data FOLDER``."""

import sys

from stayscope.cli import main
from stayscope.jobs import discover_jobs
from stayscope.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs=discover_jobs(jobs)))
