"""Command-line entry point: ``python -m propensity.llm JOB DATA_DIR [options]``."""

from propensity.cli import find_jobs, main
from propensity.llm import jobs

if __name__ == "__main__":
    main(jobs=find_jobs([jobs]))
