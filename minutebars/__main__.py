"""Entry point for ``python -m minutebars``."""

import sys

from minutebars.cli import main

sys.exit(main())
