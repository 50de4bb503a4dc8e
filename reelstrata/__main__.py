"""Entry point for `python -m reelstrata` and for `spark-submit`."""

from reelstrata.cli import main

if __name__ == "__main__":
    main()
