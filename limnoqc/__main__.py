"""Entry point for `python -m limnoqc` and for `spark-submit`."""

from limnoqc.cli import main

if __name__ == "__main__":
    main()
