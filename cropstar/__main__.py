"""Entry point for ``python -m cropstar``."""

import sys

from cropstar.cli import main

sys.exit(main())
