"""A commit log (the ledger) for atomic updates to job outputs.

A job writes to a new subfolder of its output location and then commits a small ledger entry that points to it.
Readers use the latest entry, so an interrupted job leaves the previous result in place. Data is never overwritten
or deleted: subfolders that the latest entry does not reference can be expired by storage lifecycle rules.
"""

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession

from pricesift.errors import InputError
from pricesift.sources.files import Folder

TIMESTAMP_PATTERN = r"\d{8}-\d{6}"
_LEDGER_DIR = "_ledger"
_ENTRY_FILE_FORMAT = "%010d.json"


def current_utc_timestamp() -> str:
    """Return the current UTC time as ``YYYYMMDD-HHMMSS``."""
    return datetime.now(UTC).strftime("%Y%m%d-%H%M%S")


def new_version_name(stamp: str | None = None) -> str:
    """Generate a timestamp-prefixed subfolder name that is unique across attempts."""
    if stamp and not re.fullmatch(TIMESTAMP_PATTERN, stamp):
        raise InputError(f"The stamp {stamp!r} does not have the form YYYYMMDD-HHMMSS.")
    return f"{stamp or current_utc_timestamp()}_{uuid.uuid4().hex[:12]}"


class Ledger:
    """The committed state of one output location. Supports a single writer at a time."""

    def __init__(self, spark: SparkSession, location: str):
        self._entries = Folder(spark, f"{location}/{_LEDGER_DIR}")
        # Entry numbers are contiguous, so an exponential search finds the latest without listing the full history.
        upper_bound = 1
        while self._has(upper_bound):
            upper_bound *= 2
        self._number = (
            bisect_left(
                range(upper_bound),
                True,
                upper_bound // 2 + 1,
                key=lambda n: not self._has(n),
            )
            - 1
        )
        self.state: dict[str, Any] = (
            json.loads(self._entries.read_text(_ENTRY_FILE_FORMAT % self._number))
            if self._number
            else {}
        )

    def _has(self, entry_no: int) -> bool:
        return self._entries.exists(_ENTRY_FILE_FORMAT % entry_no)

    def commit(self, **changes: Any) -> None:
        """Atomically merge ``changes`` into the state."""
        state = self.state | changes
        self._entries.write_text(
            _ENTRY_FILE_FORMAT % (self._number + 1), json.dumps(state, indent=1)
        )
        self._number += 1
        self.state = state


@contextmanager
def publishing(
    spark: SparkSession, location: str, stamp: str | None = None
) -> Iterator[str]:
    """Yield a new output folder, and commit it as the current version of ``location`` if the block succeeds."""
    stamp = stamp or current_utc_timestamp()
    version = new_version_name(stamp)
    # Create the ledger first: even an empty one stops readers from loading uncommitted files as a plain folder.
    Folder(spark, f"{location}/{_LEDGER_DIR}").create()
    yield f"{location}/{version}"
    ledger = Ledger(spark, location)
    ledger.commit(
        current=version, stamped=ledger.state.get("stamped", {}) | {stamp: version}
    )


def has_ledger(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a job output rather than a plain file or folder. Fails if it does not exist."""
    folder = Folder(spark, location)
    if not folder.exists():
        raise InputError(f"Nothing exists at {location}.")
    return folder.exists(_LEDGER_DIR)


def resolve_current_version(spark: SparkSession, location: str) -> str:
    """Return the path of the latest published version, or ``location`` itself if it is unversioned."""
    if not has_ledger(spark, location):
        return location
    state = Ledger(spark, location).state
    if not state:
        raise InputError(f"No job has finished writing to {location}.")
    return f"{location}/{state['current']}" if "current" in state else location
