"""Entry point for `python -m reelstrata.llm`."""

from reelstrata.llm.cli import main

if __name__ == "__main__":
    main()
