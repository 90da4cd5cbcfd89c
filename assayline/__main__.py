"""Entry point for ``python -m assayline`` and ``spark-submit``."""

import sys

from assayline.cli import main

sys.exit(main())
