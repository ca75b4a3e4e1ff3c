"""Entry point for `python -m telemark` and spark-submit."""

from telemark.cli import main

if __name__ == "__main__":
    main()
