"""Entry point for running the CLI with `python -m coppice` or `spark-submit`."""

import sys

from coppice.cli import main

sys.exit(main())
