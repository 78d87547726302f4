import sys

from staylens.catalog import main

sys.exit(main())
