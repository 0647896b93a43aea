"""Job entry point. Run `python -m careloom --help`, or pass this file to spark-submit."""

from careloom.cli import main

if __name__ == "__main__":
    main()
