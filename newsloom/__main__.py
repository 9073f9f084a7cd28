"""Entry point for ``python -m newsloom``."""

from newsloom.cli import main

if __name__ == "__main__":
    main()
