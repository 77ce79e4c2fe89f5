"""Entry point for ``python -m coplay`` and for spark-submit."""

from coplay.cli import main

if __name__ == "__main__":
    main()
