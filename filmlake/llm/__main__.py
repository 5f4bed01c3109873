"""Entry point for the corpus CLI. Run it with ``python -m filmlake.llm`` or pass it to ``spark-submit``."""

from filmlake.llm.cli import main

if __name__ == "__main__":
    main()
