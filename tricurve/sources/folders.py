"""Utilities for Hadoop file system folders and fault-tolerant job output."""

import json
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing
from copy import copy
from typing import NamedTuple

from pyspark.sql import SparkSession

_FINISHED = "_FINISHED"


class Folder:
    """A folder on the Hadoop file system resolved from its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._root = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def names(self) -> list[str]:
        """Return sorted entry names, excluding those Spark treats as hidden. A missing folder is treated as empty."""
        entries = (
            self._files.listStatus(self._root) if self._files.exists(self._root) else []
        )
        names = (entry.getPath().getName() for entry in entries)
        return sorted(
            name for name in names if not name.startswith(("_", ".")) or "=" in name
        )

    def inner(self, name: str) -> "Folder":
        """Return the subfolder at the given relative path."""
        subfolder = copy(self)
        subfolder.path, subfolder._root = f"{self.path}/{name}", self._entry(name)
        return subfolder

    def size(self, name: str) -> int:
        """Return the total size of a file or directory tree in bytes."""
        return self._files.getContentSummary(self._entry(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        with closing(self._files.open(self._entry(name))) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file atomically."""
        temp_path = self._entry(f".{name}-{uuid.uuid4().hex}")
        with closing(self._files.create(temp_path)) as stream:
            stream.write(text.encode())
        if self.holds(name) or not self._files.rename(temp_path, self._entry(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def holds(self, name: str) -> bool:
        """Return whether an entry exists at the given relative path."""
        return self._files.exists(self._entry(name))

    def touch(self, name: str) -> None:
        """Create an empty file."""
        self._files.createNewFile(self._entry(name))

    def move_in(self, source: "Folder", names: list[str]) -> None:
        """Move the named entries from ``source`` into this folder, creating it if necessary."""
        self._files.mkdirs(self._root)
        for name in names:
            if not self._files.rename(source._entry(name), self._entry(name)):
                raise OSError(f"cannot move {name} from {source.path} to {self.path}")

    def _entry(self, name: str):
        return self._root.suffix(f"/{name}")


class Journal:
    """Append-only log of small records, numbered consecutively from 1 so the latest is found without listing files."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder, self._known = Folder(spark, path), 0

    def holds(self, sequence_number: int) -> bool:
        """Return whether a record with this sequence number exists."""
        return self._folder.holds(f"{sequence_number}.json")

    def latest(self) -> int:
        """Return the highest sequence number, or 0 if empty, using exponential search from the last one seen."""
        stride = 1
        while self.holds(self._known + stride):
            self._known, stride = self._known + stride, 2 * stride
        while stride := stride // 2:
            self._known += stride * self.holds(self._known + stride)
        return self._known

    def entry(self, sequence_number: int) -> dict:
        """Read the record with this sequence number."""
        return json.loads(self._folder.read_text(f"{sequence_number}.json"))

    def append(self, sequence_number: int, record: dict) -> None:
        """Append a record. Its sequence number must directly follow the latest one."""
        self._folder.write_text(f"{sequence_number}.json", json.dumps(record))


def validate_name(name: str) -> str:
    """Return ``name`` if it is a valid folder name, otherwise raise ``ValueError``."""
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name, re.ASCII):
        raise ValueError(
            f"a name starts with a letter or digit and may go on with '_', '.' and '-', unlike {name!r}"
        )
    return name


class StepAttempt(NamedTuple):
    """A single attempt to write the output of a named step."""

    number: int
    name: str
    path: str


class StepFolder:
    """A folder with one numbered subfolder per step attempt. Supports only one writer at a time.

    A step is committed once its subfolder has a completion marker. Partial output from an interrupted run is never
    read, and each retry gets a new subfolder, so nothing has to be deleted or renamed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def finished(self, *names: str) -> Iterator[StepAttempt]:
        """Yield the committed steps, newest first, optionally filtered by ``names``."""
        attempts = (
            step
            for step in reversed(self._attempts())
            if not names or step.name in names
        )
        return (step for step in attempts if self._folder.holds(self._marker(step)))

    def once(self, name: str, write_fn: Callable[[StepAttempt], None]) -> StepAttempt:
        """Return the committed step ``name``. If none exists, run ``write_fn`` on a new attempt and commit it."""
        step = next(self.finished(validate_name(name)), None)
        if step is None:
            step = self._step(
                max((attempt.number for attempt in self._attempts()), default=0) + 1,
                name,
            )
            write_fn(step)
            self._folder.touch(self._marker(step))
        return step

    def _attempts(self) -> list[StepAttempt]:
        matches = (re.fullmatch(r"(\d{8})-(.+)", name) for name in self._folder.names())
        return [self._step(int(match[1]), match[2]) for match in matches if match]

    def _step(self, attempt_number: int, name: str) -> StepAttempt:
        return StepAttempt(
            attempt_number, name, f"{self._folder.path}/{attempt_number:08d}-{name}"
        )

    @staticmethod
    def _marker(step: StepAttempt) -> str:
        return f"{step.path.rpartition('/')[2]}/{_FINISHED}"
