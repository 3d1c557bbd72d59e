"""Entry point for `python -m geocensus` and spark-submit."""

from geocensus.cli import main

if __name__ == "__main__":
    main()
