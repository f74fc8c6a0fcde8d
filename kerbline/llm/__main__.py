"""Command-line entry point for the corpus jobs: ``python -m kerbline.llm``."""

from kerbline.cli import jobs_in, main
from kerbline.llm import jobs

if __name__ == "__main__":
    main(jobs=jobs_in(jobs))
