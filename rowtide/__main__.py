"""Run one sync from its configuration files: ``python -m rowtide -c sync.toml``."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence
from datetime import datetime

from rowtide.config import read_config
from rowtide.errors import SyncError
from rowtide.plans.run import incremental_sync
from rowtide.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run the sync once, print its report and return the exit code."""
    parser = argparse.ArgumentParser(
        prog="rowtide", description="Sync the rows that changed."
    )
    parser.add_argument(
        "-c", "--config", nargs="+", required=True, help="TOML files; later win"
    )
    parser.add_argument(
        "-t", "--table", help="sync only this table and its direct children"
    )
    parser.add_argument(
        "--as-of", type=datetime.fromisoformat, help="run time; by default now"
    )
    parser.add_argument(
        "-v", "--verbose", action="store_true", help="log each table's load"
    )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rowtide").setLevel(
        logging.INFO if args.verbose else logging.WARNING
    )
    try:
        config = read_config(args.config)
        spark = build_session()
        report_df = incremental_sync(
            config.definitions,
            config.source.open(spark),
            config.output,
            config.state.open(spark),
            args.as_of,
            args.table,
            **config.settings,
        )
    except SyncError as error:
        print(f"rowtide: {error}", file=sys.stderr)
        return 1
    report_df.show(report_df.count(), truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
