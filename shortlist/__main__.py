"""Entry point for ``python -m shortlist`` and ``spark-submit``."""

from shortlist.cli import main

if __name__ == "__main__":
    main()
