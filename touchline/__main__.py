"""Run a job with ``python -m touchline``."""

import sys

from touchline.cli import main

sys.exit(main())
