"""``python -m indexmill.llm <job> <folder of corpus tables> [options]``."""

import sys

from indexmill.cli import main
from indexmill.llm.queries import JOBS

sys.exit(main(jobs={job.__name__: job for job in JOBS}))
