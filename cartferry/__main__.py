"""Entry point for ``python -m cartferry`` and spark-submit."""

from cartferry.cli import main

if __name__ == "__main__":
    main()
