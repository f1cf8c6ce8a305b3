"""Command-line entry point for the corpus jobs: ``python -m meterloom.llm JOB DATA_DIR``."""

from meterloom.cli import main
from meterloom.jobs.catalog import discover_jobs
from meterloom.llm import jobs

if __name__ == "__main__":
    raise SystemExit(
        main(
            jobs=discover_jobs(jobs),
            about="Extract, filter, deduplicate, score and mix training text.",
        )
    )
