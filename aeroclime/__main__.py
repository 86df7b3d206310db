"""Entry point for `python -m aeroclime` and `spark-submit`."""

from aeroclime.cli import main

if __name__ == "__main__":
    main()
