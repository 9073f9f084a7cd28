"""Run a corpus job from the command line: ``python -m newsloom.llm JOB DATA_DIR [options]``."""

from newsloom.cli import find_jobs, main
from newsloom.llm import jobs

if __name__ == "__main__":
    main(jobs=find_jobs(jobs.__name__))
