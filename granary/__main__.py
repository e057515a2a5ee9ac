"""Entry point for ``python -m granary`` and ``spark-submit``."""

from granary.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
