"""Entry point for ``python -m peerlens`` and for ``spark-submit``."""

from peerlens.cli import main

if __name__ == "__main__":
    main()
