"""Command-line entry point for the corpus jobs: ``python -m lapledger.llm``."""

from lapledger.catalog import discover_jobs
from lapledger.cli import main
from lapledger.llm import queries

JOBS_BY_AREA = {"Corpus preparation": discover_jobs([queries])}

if __name__ == "__main__":
    main(jobs_by_area=JOBS_BY_AREA)
