"""CLI entry point. Run `python -m tallyhouse` or pass this file to spark-submit."""

import sys

from tallyhouse.cli import main

sys.exit(main())
