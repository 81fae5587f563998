"""CLI entry point: run ``python -m farehouse``, or pass this file to ``spark-submit``."""

from farehouse.cli import main

if __name__ == "__main__":
    main()
