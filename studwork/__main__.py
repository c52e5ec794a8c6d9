"""Entry point for ``python -m studwork`` and spark-submit."""

from studwork.cli import main

if __name__ == "__main__":
    main()
