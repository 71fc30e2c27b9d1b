"""Command-line entry point."""

from txlens.cli import main

if __name__ == "__main__":
    main()
