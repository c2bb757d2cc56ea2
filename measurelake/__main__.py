"""Entry point for ``python -m measurelake`` and ``spark-submit``."""

from measurelake.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
