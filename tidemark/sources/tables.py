"""Stored tables: full rebuilds, month-clustered facts, and tables that change part by part between runs.

Plain Parquet has no transactional merge and cannot overwrite a table it is
reading, so a run writes new folders and then records a commit that names the
folders of every table. Readers only follow committed folders: a run stopped
midway leaves nothing visible, and rerunning it starts from the last commit.
"""

from __future__ import annotations

import json
import threading
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions import surrogate_key

MONTH_COLUMN = "order_month"
# Bits that mark which keys a change touches: 1 MB, however many keys there are. Fuller marks only let more other rows pass.
MARK_BITS = 23
# Keys and payloads hold much random text in hexadecimal digits, which this codec halves.
COMPRESSION = "zstd"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Rebuild the table at ``path`` in full and return it read back from storage."""
    df.write.mode("overwrite").parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_month(df: DataFrame, date_column: str) -> DataFrame:
    return df.withColumn(MONTH_COLUMN, F.trunc(F.col(date_column), "month"))


def write_clustered(df: DataFrame, path: str, date_column: str, tie_columns: list[str], hash_columns: dict[str, list[str]] | None = None) -> DataFrame:
    """Write a fact in one folder per month, sorted by date within files.

    Date-range reads prune folders by the month and row groups by the date
    statistics. Adaptive execution splits a month with much data over many files
    and puts small months together in one task, without sampling the rows first.
    ``hash_columns`` names surrogate keys with the columns that each is made of:
    these keys are made again after the shuffle. A key with no such columns at hand
    is shuffled as bytes, half as long as its text.
    """
    clustered = with_month(df, date_column)
    remade = {c: surrogate_key(clustered, parts) for c, parts in (hash_columns or {}).items() if parts}
    packed = [c for c in hash_columns or {} if c not in remade]
    moved = clustered.drop(*remade).withColumns({c: F.unhex(c) for c in packed}).hint("rebalance", MONTH_COLUMN)
    (moved.sortWithinPartitions(MONTH_COLUMN, date_column, *tie_columns)
     .withColumns({**remade, **{c: F.lower(F.hex(c)) for c in packed}}).select(*clustered.columns)
     .write.mode("overwrite").partitionBy(MONTH_COLUMN).parquet(path, compression=COMPRESSION))
    return df.sparkSession.read.schema(clustered.schema).parquet(path)


def mark_possible_matches(df: DataFrame, keys: DataFrame, column: str, flag: str) -> DataFrame:
    """Add ``flag``: false only where no row of ``keys`` has the same value of ``column``.

    The values are hashed to bits, and every task gets all bits, so the rows that
    cannot match need no shuffle. Rows with the flag may still have no match.
    """
    def places(key: str) -> tuple[Column, Column, Column]:
        slot = F.xxhash64(key).bitwiseAND((1 << MARK_BITS) - 1)
        return F.shiftright(slot, 10), F.shiftright(slot, 6).bitwiseAND(15), slot.bitwiseAND(63).cast("int")

    block, word, bit = places(column)
    bits = keys.select(block.alias("_block"), word.alias("_word"), bit.alias("_bit"))
    words = [F.coalesce(F.bit_or(F.when(F.col("_word") == i, F.expr("shiftleft(1L, _bit)"))), F.lit(0).cast("long")) for i in range(16)]
    marks = F.broadcast(bits.groupBy("_block").agg(F.array(*words).alias("_marks")))
    placed = df.withColumns({"_block": block, "_word": word.cast("int"), "_bit": bit})
    found = F.expr("shiftright(get(_marks, _word), _bit) & 1") == 1
    return placed.join(marks, "_block", "left").withColumn(flag, F.coalesce(found, F.lit(False))).select(*df.columns, flag)


@dataclass(frozen=True)
class StoredTable:
    """The folders that hold a table: one for all of it, one for each load, or one for each month."""

    schema: str
    parts: dict[str, str]
    by_month: bool = False


class TableStore:
    """Tables under one root folder that change from run to run, with a commit log.

    A run stages tables: ``stage`` replaces a table, ``append`` adds a part to it,
    and ``replace_rows`` rewrites the months it touches. ``commit`` then records
    the parts of all tables with one atomic rename. ``current`` follows the latest
    commit only. The log holds one record per run.

    ``follow`` gives a store for the run after, which may start before this one
    has ended: it reads each table as soon as this run has staged it, and commits
    only after this run has. If this run is abandoned, so is the one after.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._committed: dict[str, StoredTable] = {}
        self.committed_runs: list[tuple[int, int]] = []
        self._staged: dict[str, StoredTable] = {}
        self.last_as_of: str | None = None
        self._previous: TableStore | None = None
        self._progress = threading.Condition()
        self._ended, self._abandoned = True, False  # a run of its own is at work only after ``follow``

    # ---- runs that overlap -----------------------------------------------------

    def follow(self, as_of: str | None) -> TableStore:
        """A store for the run after this one, which starts at ``as_of``. Each store of such a chain serves one run."""
        after = TableStore(self.spark, self.root)
        after._previous, after.last_as_of, after._ended = self, as_of, False
        return after

    def _wait(self, ready) -> None:
        with self._progress:
            self._progress.wait_for(lambda: self._ended or ready())
            if self._abandoned:
                raise RuntimeError("the run before was stopped")

    def _before(self, name: str) -> StoredTable | None:
        """The table as the run before left it; waits until that run has staged it or ended."""
        previous = self._previous
        if previous is None:
            return self._committed.get(name)
        previous._wait(lambda: name in previous._staged)
        return previous._staged.get(name) or previous._committed.get(name)

    def _end(self, abandoned: bool = False) -> None:
        with self._progress:
            if not self._ended:
                self._ended, self._abandoned = True, abandoned
                self._progress.notify_all()

    # ---- writing -------------------------------------------------------------

    def _new_folder(self, name: str, run_id: int) -> str:
        return f"{self.root}/{name}/part={run_id}-{uuid.uuid4().hex[:8]}"

    def stage(self, name: str, df: DataFrame, run_id: int) -> DataFrame:
        """Replace the whole table."""
        path = self._new_folder(name, run_id)
        df.write.parquet(path, compression=COMPRESSION)
        return self._stage(name, StoredTable(df.schema.json(), {"": path}))

    def append(self, name: str, df: DataFrame, run_id: int, label: str | None = None) -> DataFrame:
        """Add a part to the table; a part of the same label is replaced. Older parts hold null in new columns."""
        path = self._new_folder(name, run_id)
        df.write.parquet(path, compression=COMPRESSION)
        before = self._before(name)
        parts = {**(before.parts if before else {}), label or path.rsplit("/", 1)[1]: path}
        return self._stage(name, StoredTable(self._merged_schema(before, df), parts))

    def derive(self, name: str, source: str, step, run_id: int) -> DataFrame:
        """Keep ``step`` of every part of ``source``, a table this run has staged.

        Only parts that have joined it since are worked on, and what came from
        parts that it has lost is dropped.
        """
        table, before = self._staged[source], self._before(name)
        parts = {part: before.parts[part] for part in table.parts.values() if before and part in before.parts}
        schema = before if parts else None
        for part in table.parts.values():
            if part not in parts:
                df, path = step(self._read(source, replace(table, parts={"": part}))), self._new_folder(name, run_id)
                df.write.parquet(path, compression=COMPRESSION)
                parts[part] = path
                schema = StoredTable(self._merged_schema(schema, df), parts)
        return self._stage(name, StoredTable(schema.schema, parts))

    def changed_months(self, name: str) -> list[str] | None:
        """The months that this run has written of a table kept by month; None when the table is new."""
        before, now = self._before(name), self._staged.get(name) or self._before(name)
        if before is None:
            return None
        return [label.split("=")[1] for label, path in now.parts.items() if before.parts.get(label) != path]

    def stage_months(self, name: str, df: DataFrame, run_id: int, date_column: str, tie_columns: list[str],
                     hash_columns: dict[str, list[str]] | None = None) -> DataFrame:
        """Replace the whole table, in one part for each month."""
        path = self._new_folder(name, run_id)
        written = write_clustered(df, path, date_column, tie_columns, hash_columns)
        return self._stage(name, StoredTable(written.schema.json(), self._months(path), by_month=True))

    def replace_rows(self, name: str, fresh: DataFrame, run_id: int, keys: list[str], date_column: str, tie_columns: list[str],
                     hash_columns: dict[str, list[str]] | None = None, gone: DataFrame | None = None) -> DataFrame:
        """Remove the rows whose keys are in ``gone`` (by default those of ``fresh``) and add ``fresh``.

        Only months that lose or gain rows are read in full and written; the parts
        of all others stay as they are. New columns of ``fresh`` are added, and
        older rows hold null there; no column is dropped.

        The keys grow with the data, so they are never sent to every task. Rows whose
        first key cannot be among them are told apart before the joins, which
        leaves little to shuffle.
        """
        before, target = self._before(name), self.current(name)
        folder = f"{self.root}/_incoming/{name}-{uuid.uuid4().hex[:8]}"
        fresh = write_table(with_month(fresh, date_column), f"{folder}/fresh")
        gone = fresh.select(*keys) if gone is None else write_table(gone.select(*keys).distinct(), f"{folder}/gone")
        gone = gone.hint("merge")
        lost = mark_possible_matches(target.select(*keys, MONTH_COLUMN), gone, keys[0], "_touched").where("_touched").join(gone, keys, "left_semi").select(MONTH_COLUMN)
        months = [r[0] for r in lost.unionAll(fresh.select(MONTH_COLUMN)).distinct().collect()]
        if not months:
            return target
        old = mark_possible_matches(target.where(F.col(MONTH_COLUMN).isin(months)), gone, keys[0], "_touched")
        kept = old.where("not _touched").unionByName(old.where("_touched").join(gone, keys, "left_anti")).drop("_touched")
        path = self._new_folder(name, run_id)
        write_clustered(kept.unionByName(fresh, allowMissingColumns=True), path, date_column, tie_columns, hash_columns)
        touched = {f"{MONTH_COLUMN}={month}" for month in months}
        parts = {label: old for label, old in before.parts.items() if label not in touched}
        return self._stage(name, StoredTable(self._merged_schema(before, fresh), {**parts, **self._months(path)}, by_month=True))

    def _merged_schema(self, before: StoredTable | None, df: DataFrame) -> str:
        if before is None:
            return df.schema.json()
        schema = StructType.fromJson(json.loads(before.schema))
        known = set(schema.names)
        return StructType([*schema.fields, *[f for f in df.schema.fields if f.name not in known]]).json()

    def _stage(self, name: str, table: StoredTable) -> DataFrame:
        with self._progress:
            self._staged[name] = table
            self._progress.notify_all()
        return self._read(name, table)

    # ---- the commit log --------------------------------------------------------

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        return root.getFileSystem(conf), jvm

    def _months(self, path: str) -> dict[str, str]:
        """The month folders written under ``path``."""
        fs, jvm = self._fs()
        names = [status.getPath().getName() for status in fs.listStatus(jvm.org.apache.hadoop.fs.Path(path))]
        return {name: f"{path}/{name}" for name in names if name.startswith(f"{MONTH_COLUMN}=")}

    def commit(self, run_id: int, attempt: int = 1, as_of: str | None = None) -> None:
        """Record the run's tables: write the record to a hidden file, then rename it
        into place, so a commit is either absent or complete. Waits for the commit of the run before."""
        if self._previous is not None:
            self._previous._wait(lambda: False)
            self._committed, self.committed_runs = self._previous._committed, list(self._previous.committed_runs)
            self._previous = None
        tables = {**self._committed, **self._staged}
        seq = len(self.committed_runs)
        record = json.dumps({"seq": seq, "run_id": run_id, "attempt": attempt, "as_of": as_of,
                             "tables": {name: vars(table) for name, table in tables.items()}})
        fs, jvm = self._fs()
        folder = f"{self.root}/_commits"
        tmp = jvm.org.apache.hadoop.fs.Path(f"{folder}/.{seq:06d}-{uuid.uuid4().hex[:8]}.tmp")
        final = jvm.org.apache.hadoop.fs.Path(f"{folder}/{seq:06d}.json")
        out = fs.create(tmp, False)
        out.write(bytearray(record.encode("utf-8")))
        out.close()
        if not fs.rename(tmp, final):
            raise RuntimeError(f"could not commit run {run_id}: {final} exists")
        self._committed = tables
        self.committed_runs.append((run_id, attempt))
        self.last_as_of = as_of
        self._staged = {}
        self._end()

    def abandon(self) -> None:
        """Forget staged folders of a stopped run; they stay unreferenced."""
        self._end(abandoned=True)
        self._staged = {}

    def recover(self) -> None:
        """Reload the latest commit, as a restarted process would."""
        self._staged = {}
        fs, jvm = self._fs()
        folder = jvm.org.apache.hadoop.fs.Path(f"{self.root}/_commits")
        if not fs.exists(folder):
            self._committed, self.committed_runs, self.last_as_of = {}, [], None
            return
        log = self.spark.read.text(f"{self.root}/_commits/*.json").collect()
        records = sorted((json.loads(r["value"]) for r in log), key=lambda r: r["seq"])
        self.committed_runs = [(int(r["run_id"]), int(r["attempt"])) for r in records]
        self._committed = {name: StoredTable(**table) for name, table in records[-1]["tables"].items()} if records else {}
        self.last_as_of = records[-1].get("as_of") if records else None

    def is_committed(self, run_id: int) -> bool:
        return any(r == run_id for r, _ in self.committed_runs)

    # ---- reading ---------------------------------------------------------------

    def _read(self, name: str, table: StoredTable) -> DataFrame:
        schema = StructType.fromJson(json.loads(table.schema))
        reader = self.spark.read.schema(schema)
        if table.by_month:
            reader = reader.option("basePath", f"{self.root}/{name}")
        if not table.parts:
            return self.spark.createDataFrame([], schema)
        return reader.parquet(*table.parts.values()).select(*schema.names)

    def current(self, name: str) -> DataFrame | None:
        """The table as last committed; None when there is none."""
        table = self._before(name)
        return self._read(name, table) if table else None

    def parts(self, name: str) -> dict[str, str]:
        """The folders of the table's parts as last committed."""
        return dict(self._committed[name].parts) if name in self._committed else {}

    def create_views(self) -> list[str]:
        """Make every committed table readable by its name in the session, as a temporary view."""
        for name, table in self._committed.items():
            self._read(name, table).createOrReplaceTempView(name)
        return sorted(self._committed)
