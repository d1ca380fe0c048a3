"""Command-line entry point for the corpus jobs: ``python -m verdigrid.llm JOB SOURCE``."""

from verdigrid.cli import main
from verdigrid.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS, description="Text corpus preparation on Spark.")
