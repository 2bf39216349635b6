"""CLI entry point for the corpus jobs: ``python -m turnout.llm JOB --input DATA [--output FOLDER]``."""

import sys

from turnout.catalogue import find_module_jobs
from turnout.cli import main
from turnout.llm import jobs

if __name__ == "__main__":
    sys.exit(main(catalogue=find_module_jobs(jobs)))
