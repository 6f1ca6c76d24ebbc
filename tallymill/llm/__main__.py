"""Run a corpus job from the command line: ``python -m tallymill.llm <name> [options]``."""

from tallymill.cli import main
from tallymill.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
