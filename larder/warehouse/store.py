"""A warehouse of Parquet tables with a commit log.

Parquet has no row-level ``MERGE`` or ``UPDATE`` and Spark's overwrite is not atomic, so a
table is a list of immutable directories:

* a *replace* commit writes a whole new version, or new versions of some parts, to a fresh
  directory and makes it current;
* an *append* commit adds one more directory of rows (facts, version logs, quarantines).

Which directories are current is recorded in an append-only commit log that also holds
the saved cursors. A table version becomes visible only after its data
directory was fully written. A load publishes all its tables and its cursor in one commit
(:meth:`Warehouse.one_commit`), so a load that fails leaves everything as it was.

One writer per warehouse is assumed. Readers of a table always see whole versions.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import json
import uuid
import os
from dataclasses import dataclass, field

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.schemas import CURSOR, LAYERS, QUARANTINE
from larder.sources.tables import spread_over_cores

# Fields of a commit record; ``kind`` is 'replace', 'append', 'clear' or 'cursor'.
_LOG_FIELDS = (
    "kind",
    "layer",
    "name",
    "path",
    "last_loaded_id",
    "last_loaded_ts",
    "last_loaded_offset",
    "last_loaded_key",
    "covers",
    "part",
    "seq",
)


#: Landed documents take about half the space that Spark's default would need.
COMPRESSION = "zstd"


def _as_uri(path: str) -> str:
    return path if "://" in path else "file://" + os.path.abspath(path)


def _encode(row: dict) -> dict:
    ts = row.get("last_loaded_ts")
    return row | {"last_loaded_ts": ts.isoformat(timespec="microseconds") if ts is not None else None}


def _decode(row: dict) -> dict:
    ts = row.get("last_loaded_ts")
    return row | {"last_loaded_ts": dt.datetime.fromisoformat(ts) if ts is not None else None}


@dataclass
class Cursor:
    """A saved high-water mark. Only the fields that apply to a workflow are set."""

    last_loaded_id: int | None = None
    last_loaded_ts: dt.datetime | None = None
    last_loaded_offset: int | None = None
    last_loaded_key: str | None = None


@dataclass
class _Table:
    paths: list[str] = field(default_factory=list)
    seqs: list[int] = field(default_factory=list)  # commit number of each directory
    parts: list[str | None] = field(default_factory=list)  # the part of the table that each directory belongs to
    covers: int = 0  # for a compacted snapshot: last commit of its source log it includes


class Warehouse:
    """Tables of the ``stg``, ``dds`` and ``cdm`` layers below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._tables: dict[tuple[str, str], _Table] = {}
        self._cursors: dict[tuple[str, str], Cursor] = {}
        self._seq = 0
        self._unpublished: list[dict] | None = None
        self._replay_log()

    # ------------------------------------------------------------------ log
    # The commit log is a folder of small JSON files, one per commit, named by sequence
    # number, like a table-format transaction log. They are metadata only, written and
    # listed from the driver through Arrow's file systems (local, HDFS, S3, GCS).
    @property
    def _log_path(self) -> str:
        return f"{self.root}/_commits"

    def _replay_log(self) -> None:
        self._fs, self._log_dir = pafs.FileSystem.from_uri(_as_uri(self._log_path))
        self._fs.create_dir(self._log_dir, recursive=True)
        infos = self._fs.get_file_info(pafs.FileSelector(self._log_dir, allow_not_found=True))
        names = sorted(i.path for i in infos if i.path.endswith(".json"))
        for name in names:
            with self._fs.open_input_stream(name) as stream:
                for row in json.loads(stream.read().decode("utf-8")):
                    self._apply(_decode(row))

    def _apply(self, row: dict) -> None:
        self._seq = max(self._seq, row["seq"])
        key = (row["layer"], row["name"])
        if row["kind"] in ("replace", "append"):
            old = self._tables.get(key, _Table())
            kept = [d for d in zip(old.paths, old.seqs, old.parts) if row["kind"] == "append" or row["part"] not in (None, d[2])]
            paths, seqs, parts = map(list, zip(*kept, (row["path"], row["seq"], row["part"])))
            self._tables[key] = _Table(paths, seqs, parts, row["covers"] or old.covers)
        elif row["kind"] == "clear":
            self._tables[key] = _Table()
        elif row["kind"] == "cursor":
            self._cursors[key] = Cursor(
                row["last_loaded_id"],
                row["last_loaded_ts"],
                row["last_loaded_offset"],
                row["last_loaded_key"],
            )

    def _commit(self, **values) -> None:
        with self.one_commit():
            seq = self._seq + len(self._unpublished) + 1
            self._unpublished.append({name: None for name in _LOG_FIELDS} | values | {"seq": seq})

    @contextlib.contextmanager
    def one_commit(self):
        """Publish everything written inside at its end, together, or nothing if it raises.

        Reads inside still see the tables as they were before.
        """
        if self._unpublished is not None:
            yield
            return
        self._unpublished = []
        try:
            yield
            rows = self._unpublished
        finally:
            self._unpublished = None
        if rows:
            self._publish(rows)

    def _publish(self, rows: list[dict]) -> None:
        target = f"{self._log_dir}/{rows[0]['seq']:012d}.json"
        if self._fs.get_file_info(target).type != pafs.FileType.NotFound:
            raise RuntimeError(f"commit {rows[0]['seq']} exists: another load writes to {self.root}")
        # Written under a name the log ignores and then renamed, so a commit is whole or absent.
        draft = f"{target}.{uuid.uuid4().hex}.draft"
        with self._fs.open_output_stream(draft) as stream:
            stream.write(json.dumps([_encode(row) for row in rows], ensure_ascii=False).encode("utf-8"))
        self._fs.move(draft, target)
        for row in rows:
            self._apply(row)

    def _next_path(self, layer: str, name: str) -> str:
        """A folder no earlier attempt has used, so a load stopped before its commit can run again."""
        return f"{self.root}/{layer}/{name}/{self._seq + 1:09d}-{uuid.uuid4().hex[:8]}"

    # ------------------------------------------------------------------ tables
    def schema(self, layer: str, name: str) -> T.StructType:
        if layer == "quarantine":
            return QUARANTINE
        return LAYERS[layer][name]

    def has(self, layer: str, name: str) -> bool:
        return bool(self._tables.get((layer, name), _Table()).paths)

    def read(self, layer: str, name: str, spread: bool = False, parts: list[str] | None = None) -> DataFrame:
        """The current rows of a table, or of some of its parts; an unwritten table is empty.

        With ``spread``, a table stored as few splits is spread over the cluster's cores, for
        jobs that parse or serialise every row (landed JSON documents).
        """
        schema = self.schema(layer, name)
        table = self._tables.get((layer, name), _Table())
        paths = [path for path, part in zip(table.paths, table.parts) if parts is None or part in parts]
        if not paths:
            return self._no_rows(schema)
        return self._spread(self.spark.read.schema(schema).parquet(*paths), spread)

    def _no_rows(self, schema: T.StructType) -> DataFrame:
        """An empty table that the optimizer knows to be empty, so a merge into it shuffles nothing."""
        return self.spark.createDataFrame([], schema).limit(0)

    def _spread(self, df: DataFrame, wanted: bool) -> DataFrame:
        return spread_over_cores(df) if wanted else df

    def names(self, layer: str) -> list[str]:
        """The tables of a layer that were ever written."""
        return sorted(name for found, name in self._tables if found == layer)

    def parts(self, layer: str, name: str) -> list[str | None]:
        """The part that each current directory of a table belongs to."""
        return list(self._tables.get((layer, name), _Table()).parts)

    def replace(self, layer: str, name: str, df: DataFrame, covers: int | None = None, part: str | None = None) -> str:
        """Write ``df`` as the new whole content of a table, or of one part of it.

        ``covers`` marks a compacted snapshot of an append-only log: the last log commit
        whose rows it includes.
        """
        path = self._next_path(layer, name)
        df.select(*self.schema(layer, name).names).write.parquet(path, compression=COMPRESSION)
        self._commit(kind="replace", layer=layer, name=name, path=path, covers=covers, part=part)
        return path

    def clear(self, layer: str, name: str) -> None:
        """Make a table empty, as if it was never written."""
        self._commit(kind="clear", layer=layer, name=name)

    def share(self, layer: str, name: str, path: str, covers: int | None = None) -> None:
        """Make a directory already written for another table of the same columns the whole content of this one."""
        self._commit(kind="replace", layer=layer, name=name, path=path, covers=covers)

    def _write_split(self, layer: str, name: str, df: DataFrame, column: str) -> dict[str, str]:
        """Write ``df`` with a directory per value of ``column``; returns the directory of each value found."""
        path = self._next_path(layer, name)
        df.select(*self.schema(layer, name).names, column).write.partitionBy(column).parquet(path, compression=COMPRESSION)
        _, folder = pafs.FileSystem.from_uri(_as_uri(path))
        found = sorted(i.base_name for i in self._fs.get_file_info(pafs.FileSelector(folder)) if i.base_name.startswith(f"{column}="))
        return {value.removeprefix(f"{column}="): f"{path}/{value}" for value in found}

    def replace_parts(self, layer: str, name: str, df: DataFrame) -> None:
        """Write new content of several parts at once; ``df`` has the part of each row in ``part``."""
        with self.one_commit():
            for part, path in self._write_split(layer, name, df.repartition("part"), "part").items():
                self._commit(kind="replace", layer=layer, name=name, path=path, part=part)

    def append_split(self, layer: str, name: str, df: DataFrame, column: str) -> dict[str, str]:
        """Add the rows of ``df`` to an append-only table; returns the directory that holds the rows of each value of ``column``."""
        with self.one_commit():
            paths = self._write_split(layer, name, df, column)
            for path in paths.values():
                self._commit(kind="append", layer=layer, name=name, path=path)
        return paths

    def covers(self, layer: str, name: str) -> int:
        """The last log commit included in a compacted snapshot (0 if none)."""
        return self._tables.get((layer, name), _Table()).covers

    def last_commit(self, layer: str, name: str) -> int:
        """The commit number of the newest directory of a table (0 if unwritten)."""
        seqs = self._tables.get((layer, name), _Table()).seqs
        return seqs[-1] if seqs else 0

    def read_since(self, layer: str, name: str, after: int, spread: bool = False) -> DataFrame:
        """Rows of an append-only table added by commits after ``after``; ``spread`` as in ``read``."""
        table = self._tables.get((layer, name), _Table())
        paths = [p for p, seq in zip(table.paths, table.seqs) if seq > after]
        if not paths:
            return self._no_rows(self.schema(layer, name))
        return self._spread(self.spark.read.schema(self.schema(layer, name)).parquet(*paths), spread)

    def append(self, layer: str, name: str, df: DataFrame, part: str | None = None) -> str:
        """Add the rows of ``df`` to an append-only table, or to an append-only part of one."""
        path = self._next_path(layer, name)
        df.select(*self.schema(layer, name).names).write.parquet(path, compression=COMPRESSION)
        self._commit(kind="append", layer=layer, name=name, path=path, part=part)
        return path

    # ------------------------------------------------------------------ cursors
    def cursor(self, layer: str, workflow_key: str) -> Cursor | None:
        return self._cursors.get((layer, workflow_key))

    def save_cursor(self, layer: str, workflow_key: str, cursor: Cursor) -> None:
        self._commit(
            kind="cursor",
            layer=layer,
            name=workflow_key,
            last_loaded_id=cursor.last_loaded_id,
            last_loaded_ts=cursor.last_loaded_ts,
            last_loaded_offset=cursor.last_loaded_offset,
            last_loaded_key=cursor.last_loaded_key,
        )

    def cursors(self, layer: str) -> DataFrame:
        """The saved cursors of a layer, one row per workflow key (``srv_wf_settings``)."""
        rows = [
            (key, c.last_loaded_id, c.last_loaded_ts, c.last_loaded_offset, c.last_loaded_key, 0)
            for (lay, key), c in sorted(self._cursors.items())
            if lay == layer
        ]
        return self.spark.createDataFrame(rows, CURSOR).drop("seq")

    # ------------------------------------------------------------------ quarantine
    def quarantine(self, source: str, rejected: DataFrame) -> None:
        """Keep rejected rows (``record_key``, ``reasons``, ``payload``) of a load."""
        rows = rejected.select(
            F.lit(source).alias("source"),
            F.col("record_key").cast("string"),
            F.col("reasons"),
            F.col("payload").cast("string"),
            F.lit(self._seq + 1).cast("long").alias("seq"),
        )
        self.append("quarantine", source, rows)

    def quarantined(self, source: str) -> DataFrame:
        return self.read("quarantine", source)
