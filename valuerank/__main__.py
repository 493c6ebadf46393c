import sys

from valuerank.cli import main

sys.exit(main())
