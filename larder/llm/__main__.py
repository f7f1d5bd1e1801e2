"""``python -m larder.llm`` lists and runs the corpus jobs."""

from larder import llm
from larder.cli import main

if __name__ == "__main__":
    main(packages=[llm])
