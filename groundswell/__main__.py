"""Entry point for ``python -m groundswell`` and for ``spark-submit``."""

from groundswell.cli import main

if __name__ == "__main__":
    main()
