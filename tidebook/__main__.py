"""Entry point for ``python -m tidebook`` and ``spark-submit``."""

from tidebook.cli import main

if __name__ == "__main__":
    main()
