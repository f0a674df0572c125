import sys

from bookmill.cli import main

sys.exit(main())
