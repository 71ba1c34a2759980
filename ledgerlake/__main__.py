"""Entry point for ``python -m ledgerlake`` and ``spark-submit``."""

from ledgerlake.cli import main

if __name__ == "__main__":
    main()
