"""Entry point for ``python -m millrace`` and ``spark-submit``."""

import logging

from millrace.cli import main

if __name__ == "__main__":
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    main()
