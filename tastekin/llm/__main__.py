"""Command-line entry point for the corpus jobs: ``python -m tastekin.llm --help``."""

from tastekin.cli import main
from tastekin.llm.queries import JOBS

if __name__ == "__main__":
    main(
        jobs={job.__name__: job for job in JOBS},
        about="Prepare text corpora for training.",
    )
