import sys

from konbini.cli import main

sys.exit(main())
