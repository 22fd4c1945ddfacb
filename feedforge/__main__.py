"""CLI entry point."""

import sys

from feedforge.cli import main

sys.exit(main())
