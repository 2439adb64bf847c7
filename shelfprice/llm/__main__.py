"""Command-line entry point for the corpus jobs."""

from shelfprice.cli import main
from shelfprice.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs], program="shelfprice.llm")
