import sys

from peakledger.cli import main

sys.exit(main())
