"""Entry point for ``python -m tallymesh``."""

from tallymesh.cli import main

if __name__ == "__main__":
    main()
