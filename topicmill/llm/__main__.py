"""The entry point for ``python -m topicmill.llm`` and for ``spark-submit``."""

import sys

from topicmill.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
