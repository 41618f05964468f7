"""Entry point for ``python -m farebox`` and ``spark-submit``."""

import sys

from farebox.cli import main

sys.exit(main())
