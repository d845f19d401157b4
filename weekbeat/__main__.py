"""Run a job from the command line: ``python -m weekbeat JOB DATA_DIR [options]``."""

from weekbeat.cli import main

if __name__ == "__main__":
    main()
