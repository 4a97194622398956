"""CLI entry point for ``python -m attrsync`` and ``spark-submit attrsync/__main__.py``."""

from attrsync.cli import main

raise SystemExit(main())
