import sys

from offerhouse.cli import main

sys.exit(main())
