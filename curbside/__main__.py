"""Entry point for ``python -m curbside`` and ``spark-submit``."""

from curbside.cli import main

if __name__ == "__main__":
    main()
