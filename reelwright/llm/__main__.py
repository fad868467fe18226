"""``python -m reelwright.llm``: the library's command line, with the corpus jobs."""

from reelwright.cli import main
from reelwright.jobs import get_module_jobs
from reelwright.llm import queries

if __name__ == "__main__":
    main(jobs=get_module_jobs(queries))
