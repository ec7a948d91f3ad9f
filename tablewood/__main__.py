"""Entry point for ``python -m tablewood`` and ``spark-submit``."""

from tablewood.cli import main

if __name__ == "__main__":
    main()
