"""Versioned job output, published atomically so that readers never see a partial write."""

import math
import re
import time
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager

from trinket.storage.location import Location

PUBLISHED_MARKER = "_PUBLISHED"
FINGERPRINT_FILE = "_FINGERPRINT"
_VERSION_NAME = re.compile(r"v([0-9]{9})-[0-9a-f]{8}")


class VersionedFolder:
    """An output directory whose current version is its latest published subdirectory.

    Each run writes a new subdirectory and adds a marker on completion, so an interrupted run
    leaves the previous version intact and a rerun never mixes with it. Assumes a single writer at
    a time. An instance deletes only versions that it wrote itself, once they have been superseded
    for ``grace_seconds``, which gives readers time to finish.
    """

    def __init__(self, root: Location, grace_seconds: float = 0):
        self.root = root
        self._grace_seconds = grace_seconds
        self._own_expiries: dict[str, float] = {}

    def find_current(self) -> Location | None:
        """Return the latest published version, or ``None`` if there is none."""
        versions = (self.root / name for name in reversed(self._version_names()))
        return next((v for v in versions if (v / PUBLISHED_MARKER).exists()), None)

    def current(self) -> Location:
        """Return the latest published version, or raise ``FileNotFoundError``."""
        version = self.find_current()
        if version is None:
            raise FileNotFoundError(f"nothing has been published in {self.root}")
        return version

    @contextmanager
    def publish(self, builds_on: Collection[str] = ()) -> Iterator[Location]:
        """Yield a new version directory and publish it if the block exits without an error.

        ``builds_on`` names the earlier versions that the new one depends on, which are retained.
        """
        names = self._version_names()
        version_number = int(_VERSION_NAME.match(names[-1])[1]) + 1 if names else 1
        version = self.root / f"v{version_number:09d}-{uuid.uuid4().hex[:8]}"
        self._own_expiries[version.name] = math.inf
        try:
            yield version
        except BaseException:
            self._remove_own(version.name)
            raise
        (version / PUBLISHED_MARKER).write_bytes(b"")

        now = time.monotonic()
        for name in self._own_expiries.keys() - {version.name, *builds_on}:
            self._own_expiries[name] = min(
                self._own_expiries[name], now + self._grace_seconds
            )
            if self._own_expiries[name] <= now:
                self._remove_own(name)

    def publish_once(
        self,
        fingerprint: str,
        write: Callable[[Location], None],
        is_valid: Callable[[Location], bool] = lambda version: True,
    ) -> Location:
        """Idempotently publish the output of ``write`` for a fingerprint of inputs and settings.

        The latest version is reused if it matches the fingerprint and passes ``is_valid``: a
        published version is left unchanged, and an interrupted one is resumed by calling ``write``.
        """
        if names := self._version_names():
            version = self.root / names[-1]
            path = version / FINGERPRINT_FILE
            if (
                path.exists()
                and path.read_bytes() == fingerprint.encode()
                and is_valid(version)
            ):
                if not (version / PUBLISHED_MARKER).exists():
                    write(version)
                    (version / PUBLISHED_MARKER).write_bytes(b"")
                return version
        with self.publish() as version:
            (version / FINGERPRINT_FILE).write_bytes(fingerprint.encode())
            write(version)
        return version

    def superseded(self) -> list[Location]:
        """Return the ``publish_once`` versions older than, and not needed by, the current one."""
        current = self.find_current()
        older = (
            self.root / n for n in self._version_names() if current and n < current.name
        )
        return [version for version in older if (version / FINGERPRINT_FILE).exists()]

    def _version_names(self) -> list[str]:
        return [name for name in self.root.names() if _VERSION_NAME.fullmatch(name)]

    def _remove_own(self, name: str) -> None:
        del self._own_expiries[name]
        version = self.root / name
        version.file_system.delete(version.hadoop_path, True)
