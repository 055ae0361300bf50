"""Entry point for corpus jobs: ``python -m paysieve.llm JOB DATA_DIR``."""

from paysieve.cli import get_module_jobs, main
from paysieve.llm import queries

if __name__ == "__main__":
    main(jobs=get_module_jobs(queries))
