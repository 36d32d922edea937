"""Entry point for ``python -m topicmill`` and ``spark-submit``."""

import sys

from topicmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
