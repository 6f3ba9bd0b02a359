"""Snapshot storage for zones and warehouse tables on plain Parquet.

Parquet tables cannot be updated in place, and overwriting a path that is still being read
leaves it empty. So every write of a table goes to a new version folder,
``<root>/<table>/v-<epoch ms>-<id>``, and the newest version that holds a ``_SUCCESS``
marker is the current state. Readers never see a half-written version, a failed job
leaves the previous state current, and nothing is ever deleted.

``PartitionedZone`` adds per-partition versions for zones partitioned by day, so that a
rollback can drop or replace one day without rewriting the others.
"""

from __future__ import annotations

import json
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.session import new_run_id, run_time

# Spark's folder name for a NULL partition value.
HIVE_NULL = "__HIVE_DEFAULT_PARTITION__"


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _jvm_fs(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path`` (empty when it does not exist)."""
    hpath, fs = _jvm_fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a marker or a manifest) through the Hadoop file system."""
    hpath, fs = _jvm_fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    hpath, fs = _jvm_fs(spark, path)
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


# Write folders never change once written, so the DataFrame over one (and the file listing
# it holds) is reused for every later read in the same session.
_FOLDER_FRAMES: dict[tuple[str, str], DataFrame] = {}


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    key = (spark.sparkContext.applicationId, folder)
    if key not in _FOLDER_FRAMES:
        _FOLDER_FRAMES[key] = spark.read.parquet(folder)
    return _FOLDER_FRAMES[key]


def rebalanced(df: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` arranged for a write partitioned by ``columns``.

    The rebalance hint groups each partition value's rows into few tasks, and adaptive
    execution merges small outputs and splits a skewed value over several tasks: a
    partition gets a few well-sized files instead of one small file per task.
    """
    return df.hint("rebalance", *columns)


class SnapshotTable:
    """A table whose every state is a complete, immutable Parquet version."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.name = name
        self.path = f"{root.rstrip('/')}/{name}"
        self._latest: str | None = None
        self._given: DataFrame | None = None

    def start_from(self, df: DataFrame) -> None:
        """Let ``df``, a table stored elsewhere, be the state until a version is written.

        It is read where it lies and not copied. A later process has to name it again.
        """
        self._given = df

    def versions(self) -> list[str]:
        """Complete versions, oldest first."""
        return [
            v
            for v in list_dirs(self.spark, self.path)
            if v.startswith("v-") and path_exists(self.spark, f"{self.path}/{v}/_SUCCESS")
        ]

    def latest_path(self) -> str | None:
        if self._latest is not None:
            return self._latest
        versions = self.versions()
        return f"{self.path}/{versions[-1]}" if versions else None

    def exists(self) -> bool:
        return self._given is not None or self.latest_path() is not None

    def changed_at(self) -> int:
        """When the last version was written, in epoch milliseconds; 0 if there is none."""
        path = self.latest_path()
        return run_time(path.rsplit("/", 1)[1]) if path else 0

    def read(self) -> DataFrame:
        path = self.latest_path()
        if path is None and self._given is not None:
            return self._given
        if path is None:
            raise FileNotFoundError(f"table {self.name} has no complete version under {self.path}")
        return read_folder(self.spark, path)

    def write(self, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the new current version and return it read back from storage.

        Reading back cuts the lineage: later steps start from the stored files, not from a
        recomputation of everything that produced them.
        """
        path = f"{self.path}/{new_run_id('v')}"
        if partition_by:
            df = rebalanced(df, partition_by)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._latest = path
        return read_folder(self.spark, path)


class PartitionedZone:
    """A zone partitioned by one column, where each partition is versioned on its own.

    Data lives in write folders ``<root>/<zone>/data/w=<write id>/<column>=<value>/``; a
    manifest in ``<root>/<zone>/manifests/<id>.json`` maps each live partition value to the
    write folders that hold its rows. Writing adds a folder and a new manifest; a partition
    can be replaced, appended to, dropped, or taken over from another zone with the same
    column without copying data. Partitions a change does not touch are never rewritten,
    and no file is ever changed or removed, so older manifests stay readable.

    A zone can also start from a table stored elsewhere, whose rows are then read through a
    filter on the live partitions. ``given`` holds such tables for all zones that share it.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, column: str, given: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.column = column
        self.given = {} if given is None else given
        self.path = f"{root.rstrip('/')}/{name}"
        self._current: dict[str, list[str]] | None = None

    def _manifest_names(self) -> list[str]:
        hpath, fs = _jvm_fs(self.spark, f"{self.path}/manifests")
        if not fs.exists(hpath):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isFile())

    def manifest(self) -> dict[str, list[str]]:
        """The live partitions: value -> write folders holding its rows."""
        if self._current is None:
            names = self._manifest_names()
            self._current = (
                json.loads(read_text(self.spark, f"{self.path}/manifests/{names[-1]}")) if names else {}
            )
        return {k: list(v) for k, v in self._current.items()}

    def _commit(self, manifest: dict[str, list[str]]) -> None:
        write_text(
            self.spark,
            f"{self.path}/manifests/{new_run_id('m')}.json",
            json.dumps(manifest, sort_keys=True),
        )
        self._current = {k: list(v) for k, v in manifest.items()}

    def exists(self) -> bool:
        """Whether the zone was ever written, even if no partition is live."""
        return bool(self._current) or bool(self._manifest_names())

    def changed_at(self) -> int:
        """When the zone last changed, in epoch milliseconds; 0 if it never did."""
        names = self._manifest_names()
        return run_time(names[-1]) if names else 0

    def start_from(self, df: DataFrame, values: list[str] | None = None) -> None:
        """Let the rows of ``df``, a table stored elsewhere, be the zone's first partitions.

        Only the distinct partition values are looked up, unless ``values`` names them; no row
        is copied. A later process has to name the table again before it reads the zone.
        """
        name = f"given:{self.path}"
        self.given[name] = df
        if not self.exists():
            if values is None:
                values = [v for (v,) in df.select(F.col(self.column).cast("string")).distinct().collect()]
            self._commit({HIVE_NULL if v is None else quote(v, safe=" "): [name] for v in values})

    def _rows(self, folder: str) -> DataFrame:
        if not folder.startswith("given:"):
            return read_folder(self.spark, folder)
        if folder not in self.given:
            raise FileNotFoundError(f"zone {self.path} starts from a table that has to be named again: {folder}")
        return self.given[folder]

    def read(self, values: list[str] | None = None) -> DataFrame | None:
        """The zone, or only the given partition values; ``None`` when nothing is live.

        Each write folder is read once with a partition filter, so the files of pruned
        partitions are never listed or opened.
        """
        manifest = self.manifest()
        keep = sorted(manifest) if values is None else [v for v in values if v in manifest]
        by_folder: dict[str, list[str]] = {}
        for v in keep:
            for folder in manifest[v]:
                by_folder.setdefault(folder, []).append(v)
        parts = []
        for folder in sorted(by_folder):
            wanted = [unquote(v) for v in by_folder[folder]]
            named = [v for v in wanted if v != HIVE_NULL]
            cond = F.col(self.column).cast("string").isin(*named)
            if HIVE_NULL in wanted:
                cond = cond | F.col(self.column).isNull()
            parts.append(self._rows(folder).filter(cond))
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def _write(self, df: DataFrame) -> tuple[str, list[str]]:
        folder = f"{self.path}/data/w={new_run_id('w').replace('-', '')}"
        rebalanced(df, [self.column]).write.mode("errorifexists").partitionBy(self.column).parquet(folder)
        written = [d.split("=", 1)[1] for d in list_dirs(self.spark, folder) if d.startswith(f"{self.column}=")]
        return folder, written

    def change(self, drop: list[str] = (), replace: DataFrame | None = None, append: DataFrame | None = None,
               take: tuple["PartitionedZone", list[str]] | None = None) -> list[str]:
        """Apply one change as a single new manifest and return the live values.

        ``drop`` removes partitions; ``replace`` writes rows that replace their partitions;
        ``append`` writes rows added to their partitions; ``take`` makes the listed
        partitions of another zone (same column) the partitions of this one.
        """
        manifest = {k: v for k, v in self.manifest().items() if k not in set(drop)}
        if take is not None:
            other, values = take
            theirs = other.manifest()
            for v in values:
                if v in theirs:
                    manifest[v] = list(theirs[v])
        if replace is not None:
            folder, written = self._write(replace)
            for v in written:
                manifest[v] = [folder]
        if append is not None:
            folder, written = self._write(append)
            for v in written:
                manifest[v] = manifest.get(v, []) + [folder]
        self._commit(manifest)
        return sorted(manifest)

    def write_partitions(self, df: DataFrame, values: list[str] = ()) -> list[str]:
        """Replace the partitions present in ``df``, and ``values``, with its rows.

        A partition named in ``values`` for which ``df`` has no rows is left empty; all other
        partitions stay.
        """
        self.change(drop=values, replace=df)
        return sorted(self.manifest())

    def write_all(self, df: DataFrame) -> None:
        """Let ``df``'s rows replace every partition."""
        self.change(drop=list(self.manifest()), replace=df)

    def read_written(self, df: DataFrame, values: list[str]) -> DataFrame:
        """The partitions ``values`` after ``df`` was written to them; no rows if it had none."""
        rows = self.read(values)
        return df.limit(0) if rows is None else rows

    def append_partitions(self, df: DataFrame) -> None:
        """Add ``df``'s rows to their partitions without rewriting what is there."""
        self.change(append=df)

    def drop_partitions(self, values: list[str]) -> None:
        """Remove partitions from the live zone (their files stay for older manifests)."""
        self.change(drop=values)

    def replace(self, drop: list[str], df: DataFrame | None) -> None:
        """Drop ``drop`` and write ``df``'s partitions as one new manifest."""
        self.change(drop=drop, replace=df)
