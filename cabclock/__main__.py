import sys

from cabclock.cli import main

sys.exit(main())
