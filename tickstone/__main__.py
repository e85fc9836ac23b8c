import sys

from tickstone.cli import main

sys.exit(main())
