"""Command-line interface for the corpus jobs: ``python -m tabrisk.llm JOB DATA_DIR [options]``."""

from tabrisk.cli import discover_jobs, main
from tabrisk.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs(queries))
