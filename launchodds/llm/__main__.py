"""Command-line entry point for the corpus jobs: ``python -m launchodds.llm JOB DATA_DIR [options]``."""

import sys

from launchodds.cli import main

if __name__ == "__main__":
    sys.exit(main(packages=["llm"]))
