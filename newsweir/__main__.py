"""CLI entry point for ``python -m newsweir`` and ``spark-submit``."""

from newsweir.cli import main

if __name__ == "__main__":
    main()
