"""Entry point for ``python -m grantbook`` and ``spark-submit``."""

from grantbook.cli import main

if __name__ == "__main__":
    main()
