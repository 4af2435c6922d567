import sys

from zoneload.cli import main

sys.exit(main())
