"""CLI entry point for ``python -m tremorlake`` and ``spark-submit``."""

import sys

from tremorlake.cli import main

sys.exit(main())
