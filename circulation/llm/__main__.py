"""CLI entry point for the corpus queries: `python -m circulation.llm JOB ROOT [options]`."""

from circulation.cli import collect_jobs, main
from circulation.llm import queries

if __name__ == "__main__":
    main(jobs=collect_jobs(queries))
