"""CLI entry point. Run ``python -m foilwake`` or pass this file to ``spark-submit``."""

from foilwake.cli import main

if __name__ == "__main__":
    main()
