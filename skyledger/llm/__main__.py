"""Entry point for ``python -m skyledger.llm``."""

from skyledger.llm.cli import main

if __name__ == "__main__":
    main()
