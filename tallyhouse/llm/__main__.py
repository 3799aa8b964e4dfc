"""Entry point for the corpus commands: `python -m tallyhouse.llm --help`."""

from tallyhouse.llm.cli import main

if __name__ == "__main__":
    main()
