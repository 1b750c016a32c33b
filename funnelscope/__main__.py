"""CLI entry point for `python -m funnelscope` and `spark-submit`."""

from funnelscope.cli import main

if __name__ == "__main__":
    main()
