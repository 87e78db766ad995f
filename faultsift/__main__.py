"""CLI entry point for `python -m faultsift` and `spark-submit faultsift/__main__.py`."""

from faultsift.cli import main

if __name__ == "__main__":
    main()
