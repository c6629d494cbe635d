"""CLI entry point for ``python -m covercast`` and ``spark-submit``."""

from covercast.cli import main

if __name__ == "__main__":
    main()
