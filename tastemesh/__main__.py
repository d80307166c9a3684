"""Command-line entry point."""

from tastemesh.cli import main

if __name__ == "__main__":
    main()
