"""Entry point for ``python -m masthead`` and ``spark-submit``."""

from masthead.cli import main

if __name__ == "__main__":
    main()
