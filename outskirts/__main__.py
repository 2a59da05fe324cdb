import sys

from outskirts.cli import main

sys.exit(main())
