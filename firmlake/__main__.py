"""Entry point for ``python -m firmlake`` and ``spark-submit firmlake/__main__.py``."""

import sys

from firmlake.cli import main

sys.exit(main())
