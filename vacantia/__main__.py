import sys

from vacantia.cli import main

sys.exit(main())
