"""Command-line entry point."""

from lendscope.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
