"""CLI entry point. Run `python -m spokeline`, or pass this file to spark-submit."""

from spokeline.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
