import sys

from fareflow.jobs import main

sys.exit(main())
