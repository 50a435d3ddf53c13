"""Entry point for `python -m trialtide` and spark-submit."""

from trialtide.cli import main

if __name__ == "__main__":
    main()
