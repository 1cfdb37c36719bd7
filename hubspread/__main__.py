"""CLI entry point for `python -m hubspread` and spark-submit."""

from hubspread.cli import main

if __name__ == "__main__":
    main()
