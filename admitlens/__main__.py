"""``python -m admitlens``: see :mod:`admitlens.cli`."""

import sys

from admitlens.cli import main

sys.exit(main())
