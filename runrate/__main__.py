"""Entry point for ``python -m runrate`` and ``spark-submit``."""

from runrate.cli import main

if __name__ == "__main__":
    main()
