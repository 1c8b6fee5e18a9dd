"""Run a corpus job: ``python -m peerlens.llm <job> --data <folder>``."""

from peerlens.cli import main
from peerlens.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
