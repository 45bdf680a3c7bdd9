"""Entry point for ``python -m brewline`` and for ``spark-submit``."""

from brewline.cli import main

if __name__ == "__main__":
    main()
