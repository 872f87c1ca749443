"""CLI entry point: ``python -m fairlot`` or ``spark-submit fairlot/__main__.py``."""

import sys

from fairlot.cli import main

sys.exit(main())
