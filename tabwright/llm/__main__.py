"""Command-line interface for corpus jobs: ``python -m tabwright.llm JOB SOURCE OUTPUT [options]``."""

from tabwright.cli import main
from tabwright.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
