import sys

from indexmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
