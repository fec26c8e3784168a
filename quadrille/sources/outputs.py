"""Versioned output tables for jobs.

Overwriting a Parquet directory deletes the old data before the new data exists, so a job that fails
mid-write loses the table. Instead, each write here goes to a new directory and takes effect only
once its commit marker is created. A table supports one writer at a time, and a writer deletes only
the directories it wrote itself.
"""

from __future__ import annotations

import hashlib
import logging
import math
import posixpath
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import lit, row_number

from quadrille.operators.joins import union_all
from quadrille.runtime import run_in_parallel, new_scratch_path
from quadrille.sources.files import FileSystem
from quadrille.sources.tables import read_text

log = logging.getLogger(__name__)

UNTAGGED = -1
# Parquet readers skip names that start with an underscore.
MARKER = "_COMMITTED"
SUPERSEDED = "_SUPERSEDED"
SOURCES = "_sources"
HISTORY = "_history"
WRITES_PER_MERGE = 8


class Version(NamedTuple):
    """A committed version. ``writes`` counts the writes that make up the table as of this version.

    ``tag`` identifies the input it was built from, such as a streaming micro-batch.
    """

    number: int
    writes: int
    tag: int


def _compaction_span(writes: int) -> int:
    """Return how many writes this one compacts, including itself: 8 for every 8th, 64 for every 64th, etc."""
    return (
        1
        if writes % WRITES_PER_MERGE
        else WRITES_PER_MERGE * _compaction_span(writes // WRITES_PER_MERGE)
    )


class _VersionedWrites:
    """Base class for tables that write version directories under ``home``, each committed by a marker file."""

    def __init__(self, spark: SparkSession, path: str, home: str) -> None:
        self.spark = spark
        self.path = path
        self._home = home
        self._files = FileSystem(spark, path)
        self._written = set()

    @contextmanager
    def _write(self, number: int, writes: int, tag: int) -> Iterator[str]:
        yield self._folder(number)
        self._files.create_empty(
            f"{self._folder(number)}/{MARKER}.{number}.{writes}.{tag}"
        )
        self._written.add(number)

    def _retire(self, number: int) -> None:
        if number in self._written:
            self._written.remove(number)
            self._files.remove(self._folder(number))

    def _folder(self, number: int) -> str:
        return f"{self._home}/v{number:08d}"

    def _numbers(self) -> list[int]:
        """Return the numbers of all version directories, committed or not, in descending order."""
        return sorted(
            (
                int(name[1:])
                for name in self._files.names(f"{self._home}/v" + "[0-9]" * 8)
            ),
            reverse=True,
        )

    def _version_in(self, version_dir: str) -> Version | None:
        markers = self._files.names(f"{version_dir}/{MARKER}.*")
        if not markers:
            return None
        # If the marker has no version number, take it from the directory name.
        return Version(*map(int, [version_dir[-8:], *markers[0].split(".")[1:]][-3:]))

    def _finished(self) -> Iterator[Version]:
        return filter(
            None, (self._version_in(self._folder(number)) for number in self._numbers())
        )


class OutputTable(_VersionedWrites):
    """A table that is fully overwritten on each write and can be read directly from its path.

    Data is staged in a sibling ``_history`` directory and swapped in with two renames. If a job fails
    between them, the next access completes the swap. Versions from earlier runs remain in ``_history``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        parent, name = posixpath.split(path.rstrip("/"))
        super().__init__(spark, path.rstrip("/"), posixpath.join(parent, HISTORY, name))

    def latest(self) -> Version | None:
        """Return the current version, if any, after completing any interrupted swap."""
        if not self._files.names(self.path) and (
            pending := next(self._finished(), None)
        ):
            if self._files.names(f"{self._folder(pending.number)}/{SUPERSEDED}"):
                return None
            self._files.rename(self._folder(pending.number), self.path)
        return self._version_in(self.path)

    def folder(self) -> str:
        """Return the table path, raising if it has no committed version."""
        if not self.latest():
            raise FileNotFoundError(f"No finished table at {self.path}")
        return self.path

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self.spark.read.parquet(self.folder())

    @contextmanager
    def new_version(self, tag: int = UNTAGGED) -> Iterator[str]:
        """Yield a staging directory that replaces the table if the block exits without an error."""
        previous = self.latest()
        if not previous and self._files.names(self.path):
            raise FileExistsError(
                f"{self.path} exists, and is not a table that a job has saved"
            )
        with self._write(
            max([previous.number if previous else 0, *self._numbers()]) + 1, 1, tag
        ) as staging_dir:
            yield staging_dir
        if previous:
            self._files.rename(self.path, self._folder(previous.number))
        self._files.rename(staging_dir, self.path)
        if previous:
            self._files.create_empty(f"{self._folder(previous.number)}/{SUPERSEDED}")
            self._retire(previous.number)
        log.info("Wrote %s", self.path)

    def replace(
        self,
        df: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
        tag: int = UNTAGGED,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the data read back from storage.

        ``check`` validates the staged data before the commit; if it raises, the existing table is unchanged.
        """

        def read_back(path: str) -> DataFrame:
            written_df = self.spark.read.schema(df.schema).parquet(path)
            return written_df.select(df.columns) if partition_by else written_df

        with self.new_version(tag) as staging_dir:
            df.write.partitionBy(*partition_by).parquet(staging_dir)
            if check:
                check(read_back(staging_dir))
        return read_back(self.path)

    def replace_with_text(self, lines: DataFrame) -> DataFrame:
        """Overwrite the table with a single string column as text files, and return the lines read back."""
        with self.new_version() as staging_dir:
            lines.write.text(staging_dir)
        return read_text(self.spark, self.path)


class IncrementalTable(_VersionedWrites):
    """A table that supports appends, or upserts when ``keys`` is given.

    Each write stores only the new rows. Tiered compaction keeps the number of directories small
    while rewriting each row only a few times.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str] = ()
    ) -> None:
        super().__init__(spark, path.rstrip("/"), path.rstrip("/"))
        self.keys = list(keys)

    def latest(self) -> Version | None:
        """Return the latest committed version, if any."""
        return next(self._finished(), None)

    def folders(self) -> list[str]:
        """Return the live version directories, newest first. All others are safe to delete."""
        version_dirs = [
            self._folder(version.number) for version in self._live_versions()
        ]
        if not version_dirs:
            raise FileNotFoundError(f"No finished table at {self.path}")
        return version_dirs

    def read(self) -> DataFrame:
        """Read the current table by merging its live versions."""
        version_dirs = self.folders()
        reader = self.spark.read.schema(self.spark.read.parquet(version_dirs[0]).schema)
        return self._merged([reader.parquet(path) for path in version_dirs])

    def sources(self) -> DataFrame:
        """Return the ``file_name`` of every source file recorded by :meth:`add`."""
        return self._sources_in(self.folders())

    def add(
        self, df: DataFrame, *, sources: DataFrame | None = None, tag: int = UNTAGGED
    ) -> None:
        """Append ``df``, or upsert it if the table has keys. Upserts expect one row per key.

        ``sources`` lists the files the rows came from. Both are committed atomically, so a
        restarted job never sees a file that is recorded but not merged, or vice versa.
        """
        live_versions = list(self._live_versions())
        writes = live_versions[0].writes + 1 if live_versions else 1
        versions_to_compact = [
            v.number
            for v in live_versions
            if v.writes > writes - _compaction_span(writes)
        ]
        if dirs_to_compact := [self._folder(number) for number in versions_to_compact]:
            df = self._merged(
                [df, *map(self.spark.read.schema(df.schema).parquet, dirs_to_compact)]
            )
            if sources is not None:
                sources = sources.unionByName(self._sources_in(dirs_to_compact))
        with self._write(
            max(self._numbers(), default=0) + 1, writes, tag
        ) as version_dir:
            df.write.parquet(version_dir)
            if sources is not None:
                sources.write.parquet(f"{version_dir}/{SOURCES}")
        for number in versions_to_compact:
            self._retire(number)
        log.info("Wrote %s", version_dir)

    def _live_versions(self) -> Iterator[Version]:
        """Yield the committed versions that have not been compacted into a later one, newest first."""
        remaining_writes = math.inf
        for version in self._finished():
            if version.writes <= remaining_writes:
                yield version
                remaining_writes = version.writes - _compaction_span(version.writes)
            if remaining_writes == 0:
                return

    def _sources_in(self, version_dirs: Sequence[str]) -> DataFrame:
        globs = [
            f"{path}/{SOURCES}/part-*"
            for path in version_dirs
            if self._files.names(f"{path}/{SOURCES}")
        ]
        return self.spark.read.schema("file_name string").parquet(*globs)

    def _merged(self, dfs_newest_first: Sequence[DataFrame]) -> DataFrame:
        if not self.keys or len(dfs_newest_first) == 1:
            return union_all(dfs_newest_first)
        combined_df = union_all(
            df.withColumn("_age", lit(age)) for age, df in enumerate(dfs_newest_first)
        )
        is_latest = (
            row_number().over(Window.partitionBy(*self.keys).orderBy("_age")) == 1
        )
        return (
            combined_df.withColumn("_newest", is_latest)
            .filter("_newest")
            .drop("_age", "_newest")
        )


class Outputs:
    """Manage a job's outputs under ``output_dir``, which defaults to a new path in the shared directory."""

    def __init__(
        self, spark: SparkSession, output_dir: str | None, resume: bool = False
    ) -> None:
        self.spark = spark
        self.folder = (output_dir or new_scratch_path(spark, "output")).rstrip("/")
        self.resume = resume

    def path(self, name: str) -> str:
        """Return the path of the named table, model or streaming checkpoint."""
        return f"{self.folder}/{name}"

    def table(self, name: str) -> OutputTable:
        """Return the named output table."""
        return OutputTable(self.spark, self.path(name))

    def growing_table(self, name: str, keys: Sequence[str] = ()) -> IncrementalTable:
        """Return the named incremental table, for appends or for upserts on ``keys``."""
        return IncrementalTable(self.spark, self.path(name), keys)

    def save(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the named table and return the data read back from storage."""
        return self.table(name).replace(df, partition_by=partition_by)

    def save_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several independent tables concurrently."""
        saved_dfs = run_in_parallel(
            self.spark, lambda name: self.save(name, tables[name]), tables
        )
        return dict(zip(tables, saved_dfs))

    def save_model(self, name: str, model: PipelineModel) -> None:
        """Save the named model, replacing any previous version."""
        with self.table(name).new_version() as staging_dir:
            model.save(staging_dir)

    def load_model(self, name: str) -> PipelineModel:
        """Load the latest version of the named model."""
        return PipelineModel.load(self.table(name).folder())

    def step(
        self,
        name: str,
        build: Callable[[], DataFrame],
        inputs: Sequence[object] = (),
        after: str | None = None,
    ) -> DataFrame:
        """Build and save one pipeline step, or reuse its output from an earlier run when resuming.

        Saved output is reused only if it was built from the same ``inputs`` and the current version
        of the upstream table ``after``, so a resumed pipeline never mixes stale and new results.
        """
        table = self.table(name)
        input_fingerprint = fingerprint(
            *inputs, self.table(after).latest() if after else None
        )
        saved_version = table.latest() if self.resume else None
        if saved_version and saved_version.tag == input_fingerprint:
            log.info("Resuming from %s", table.path)
            return table.read()
        return table.replace(build(), tag=input_fingerprint)


def fingerprint(*inputs: object) -> int:
    """Hash parameters and DataFrames into a tag, using each DataFrame's input file paths, sizes and mtimes."""

    def get_signature(value: object) -> object:
        if not isinstance(value, DataFrame):
            return value
        return [
            (path, FileSystem(value.sparkSession, path).stamp(path))
            for path in sorted(value.inputFiles())
        ]

    return int.from_bytes(
        hashlib.sha256(
            repr([get_signature(value) for value in inputs]).encode()
        ).digest()[:7],
        "big",
    )
