"""Entry point for ``python -m munipanel`` and ``spark-submit``."""

from munipanel.cli import main

if __name__ == "__main__":
    main()
