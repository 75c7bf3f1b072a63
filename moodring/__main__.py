"""Entry point for ``python -m moodring`` and for ``spark-submit``."""

from moodring.cli.main import main

if __name__ == "__main__":
    main()
