"""Entry point for ``python -m promolift`` and spark-submit."""

from promolift.cli import main

if __name__ == "__main__":
    main()
