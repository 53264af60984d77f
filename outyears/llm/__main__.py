"""Run one corpus job: ``python -m outyears.llm JOB --data-dir DIR``. Without a job, list them."""

from outyears.cli import find_jobs, main
from outyears.llm import queries

if __name__ == "__main__":
    main(jobs=find_jobs(queries))
