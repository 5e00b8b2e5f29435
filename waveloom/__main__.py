"""CLI entry point. Run `python -m waveloom`, or pass this file to `spark-submit`."""

import sys

from waveloom.cli import main

sys.exit(main())
