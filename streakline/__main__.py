"""Entry point for ``python -m streakline`` and ``spark-submit``."""

from streakline.cli import main

if __name__ == "__main__":
    main()
