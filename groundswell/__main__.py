"""CLI entry point for `python -m groundswell` and `spark-submit`."""

import sys

from groundswell.cli import main

sys.exit(main())
