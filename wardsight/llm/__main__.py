"""Command line for the corpus jobs: ``python -m wardsight.llm JOB --input FOLDER [--result FOLDER]``."""

from wardsight.__main__ import main
from wardsight.jobs import discover_jobs
from wardsight.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
