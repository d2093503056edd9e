"""Command-line entry point: ``python -m tablewright --help``."""

import sys

from tablewright.cli import main

sys.exit(main())
