"""Entry point for ``python -m buycast`` and ``spark-submit``."""

from buycast.cli import main

if __name__ == "__main__":
    main()
