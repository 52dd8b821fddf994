"""Entry point for `python -m tillsift` and for `spark-submit`."""

import sys

from tillsift.cli import main

if __name__ == "__main__":
    sys.exit(main())
