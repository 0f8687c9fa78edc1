"""Entry point for `python -m rowguard`."""

from rowguard.cli import main

raise SystemExit(main())
