"""Entry point for `python -m fitrank` and spark-submit."""

from fitrank.cli import main

if __name__ == "__main__":
    main()
