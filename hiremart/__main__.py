import sys

from hiremart.cli import main

sys.exit(main())
