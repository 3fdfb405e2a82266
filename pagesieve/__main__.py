import logging
import sys

from pagesieve.cli import main

if __name__ == "__main__":
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pagesieve").setLevel(logging.INFO)
    sys.exit(main(sys.argv[1:]))
