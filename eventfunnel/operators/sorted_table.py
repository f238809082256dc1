"""A keyed event table that stays compact: sorted files, and a manifest that says which of them count.

The rows are those of :mod:`eventfunnel.operators.keyed`.  Every write adds files under
``run-<id>/`` and then a new version of the manifest, one small Parquet file under
``_manifest/version=<n>``.  Readers take the newest version, so they see all of a write or
nothing of it.  The manifest knows the first and last key of each file, and a read of some
keys opens only files that can hold them.

Batches arrive at level 0, where files may overlap.  In the levels below, the files of one
level never do.  :meth:`SortedTable.compact` merges files into the next level together with
the files there that their key ranges touch, and leaves all others as they are.

Files that a newer version no longer lists are removed by :meth:`SortedTable.remove_replaced`
if this object wrote them; others are listed by :meth:`SortedTable.replaced` and left to the caller.
The manifest is read on Spark's driver: one row per stored file.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import asdict, dataclass, replace
from uuid import uuid4

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventfunnel.operators.keyed import CELLS_TYPE, cell, resolve_latest
from eventfunnel.session import stored

ROWS = f"rowkey string, written_at long, cells {CELLS_TYPE}, batch_id long"
COLUMNS = ["rowkey", "written_at", "cells", "batch_id"]
FILE_ROWS = 4_000_000    # rows of a merged file
LEVEL_RUNS = 4           # batches at level 0, and growth of the levels below, before a merge


@dataclass(frozen=True)
class File:
    """A stored file: its path in the table, level, first and last key, rows and greatest batch."""

    file: str
    level: int
    first: str
    last: str
    rows: int
    batch: int

    def touches(self, first: str | None, last: str | None) -> bool:
        # Python and Spark both compare text by code point
        return (last is None or self.first <= last) and (first is None or self.last >= first)


def owner(rowkey: Column | str = "rowkey") -> Column:
    """The member of a key of either form, exactly as written; null for other keys."""
    k = F.col(rowkey) if isinstance(rowkey, str) else rowkey
    member_first = k.startswith("m") & F.substring(k, -13, 13).rlike(r"^[0-9]{13}\z") & (F.length(k) >= 14)
    return F.when(member_first, F.substring(k, F.lit(2), F.length(k) - 14)).when(
        F.substring(k, 1, 14).rlike(r"^[0-9]{13}m\z"), F.substring(k, F.lit(15), F.length(k)))


def event_digits(rowkey: str = "rowkey") -> Column:
    """The 13 digits of a key that has an :func:`owner`."""
    return F.when(F.col(rowkey).startswith("m"), F.substring(rowkey, -13, 13)).otherwise(F.substring(rowkey, 1, 13))


def _stored_file() -> Column:
    """The path within its table of the file that a row is read from."""
    return F.regexp_extract("_metadata.file_path", r"run-[0-9a-f]{12}/[^?]*$", 0)


def _listed(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small table of values known here; as Arrow data it needs no Python in the tasks."""
    names = [c.split()[0] for c in schema.split(", ")]
    table = pa.table({n: pa.array(c) for n, c in zip(names, zip(*rows))})
    return spark.createDataFrame(table).selectExpr(*[f"cast({c.split()[0]} as {c.split()[1]})" for c in schema.split(", ")])


def _order() -> Column:
    name = cell("info", "event_name")
    return F.struct("batch_id", name.isNotNull(), name, "written_at")


def backlog(rows: DataFrame) -> list[tuple[int, int]]:
    """The first and last id of groups of waiting batches, in the order in which to append them.

    Each group has at least half as many rows as all groups before it, so their number grows
    with the logarithm of the number of batches, and the merges between them rewrite a few
    times the rows in all.  One small row per batch is read on Spark's driver.
    """
    groups, stored_rows, first, size = [], 0, None, 0
    batches = sorted(tuple(r) for r in rows.groupBy("batch_id").count().collect())
    for batch_id, count in batches:
        first, size = batch_id if first is None else first, size + count
        if 2 * size >= stored_rows or batch_id == batches[-1][0]:
            groups.append((first, batch_id))
            stored_rows, first, size = stored_rows + size, None, 0
    return groups


class SortedTable:
    def __init__(self, spark: SparkSession, path: str, file_rows: int = FILE_ROWS, level_runs: int = LEVEL_RUNS):
        self.spark, self.path = spark, path.rstrip("/")
        self.file_rows, self.level_runs = file_rows, level_runs
        self.made: set[str] = set()

    # -- manifest -----------------------------------------------------------------------

    def _versions(self) -> DataFrame | None:
        try:
            return self.spark.read.schema("file string, level int, first string, last string, rows long, batch long, "
                                          "version int").parquet(f"{self.path}/_manifest")
        except AnalysisException:
            return None

    def version(self) -> int:
        """The number of the newest version; 0 before the first write."""
        versions = self._versions()
        return 0 if versions is None else versions.agg(F.max("version")).first()[0] or 0

    def files(self) -> list[File]:
        """The files of the newest version."""
        number = self.version()
        rows = self._versions().where(F.col("version") == number).drop("version").collect() if number else []
        return [File(**r.asDict()) for r in rows if r.file]

    def _publish(self, version: int, files: Iterable[File]) -> None:
        """Make ``files`` the table; refused if another writer has published since ``version``."""
        rows = [tuple(asdict(f).values()) for f in files] or [("", 0, "", "", 0, -1)]
        (_listed(self.spark, rows, "file string, level int, first string, last string, rows long, batch long")
         .coalesce(1).write.mode("errorifexists").parquet(f"{self.path}/_manifest/version={version + 1}"))

    def _write(self, rows: DataFrame, level: int, part: str | None = None) -> list[File]:
        """Store rows in new sorted files; with ``part``, a column, no file holds rows of two parts."""
        run, keys = f"run-{uuid4().hex[:12]}", [part] * bool(part) + ["rowkey"]
        writer = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).write.option(
            "maxRecordsPerFile", self.file_rows)
        (writer.partitionBy(part) if part else writer).parquet(f"{self.path}/{run}")
        written = self.spark.read.schema(ROWS).option("recursiveFileLookup", "true").parquet(f"{self.path}/{run}")
        found = written.groupBy(_stored_file().alias("file")).agg(
            F.min("rowkey").alias("first"), F.max("rowkey").alias("last"), F.count("*").alias("rows"),
            F.max("batch_id").alias("batch"))
        files = [File(level=level, **r.asDict()) for r in found.collect()]
        self.made |= {f.file for f in files}
        return files

    def replaced(self) -> list[str]:
        """Files that an earlier version lists and the newest does not."""
        versions = self._versions()
        now = {f.file for f in self.files()}
        listed = [] if versions is None else versions.select("file").distinct().collect()
        return sorted(r.file for r in listed if r.file and r.file not in now)

    def remove_replaced(self) -> list[str]:
        """Delete the replaced files that this object wrote, and return those left for the caller.

        Readers that still read an older version would miss them, so call it once those are done.
        """
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        for file in (gone := self.made.intersection(self.replaced())):
            path = hadoop(f"{self.path}/{file}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, False)
        self.made -= gone
        return [f for f in self.replaced() if f not in gone]

    # -- reading ------------------------------------------------------------------------

    def _rows(self, files: Iterable[File]) -> DataFrame:
        paths = [f"{self.path}/{f.file}" for f in files]
        return self.spark.read.schema(ROWS).parquet(*paths) if paths else self.spark.createDataFrame([], ROWS)

    def _marked(self, files: dict[File, int], mark: str) -> DataFrame:
        """The rows of files, each with the number given to its file."""
        marks = _listed(self.spark, [(f.file, n) for f, n in files.items()], f"_file string, {mark} int")
        return self._rows(files).withColumn("_file", _stored_file()).join(marks, "_file").drop("_file")

    def read(self, first: str | None = None, last: str | None = None) -> DataFrame:
        """The stored rows with keys from ``first`` to ``last``, both included; all files without bounds.

        Overwritten rows that no merge has met yet are among them: see ``keyed.resolve_latest``.
        """
        rows = self._rows(f for f in self.files() if f.touches(first, last))
        for bound, keep in ((first, F.col("rowkey") >= first), (last, F.col("rowkey") <= last)):
            rows = rows if bound is None else rows.where(keep)
        return rows

    # -- writing ------------------------------------------------------------------------

    def load(self, rows: DataFrame) -> None:
        """Add stored rows that carry their own ``batch_id``, repeated ones as often as they are."""
        version, files = self.version(), self.files()
        self._publish(version, [*files, *self._write(rows.select(*COLUMNS, F.col("batch_id").alias("part")), 0, "part")])

    def append(self, rows: DataFrame, batch_id: int, log_changes: bool = False, first_id: int | None = None) -> None:
        """Add a batch ``rowkey, written_at, cells``; one delivered again replaces its own rows.

        Batches come in ascending order, so one that a merge has taken in is already complete.
        With ``first_id``, ``rows`` are all batches from that one to ``batch_id`` and carry their own
        ``batch_id``: they are stored at once, and if delivered again, then together (see :func:`backlog`).
        With ``log_changes``, what each batch changes for readers is added to :meth:`change_log`.
        """
        version, files = self.version(), self.files()
        if any(f.level and f.batch >= batch_id for f in files):
            return
        if first_id is None:
            first_id, rows = batch_id, rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
        rows = rows.select(*COLUMNS)
        if log_changes:
            self._changes(rows, files, first_id).write.mode("overwrite").parquet(
                f"{self.path}/_changes/up_to={int(batch_id)}")
        new = [replace(f, batch=batch_id) for f in self._write(rows, 0)]
        self._publish(version, [*[f for f in files if f.level or f.batch != batch_id], *new])

    def _changes(self, batches: DataFrame, files: list[File], first_id: int) -> DataFrame:
        name = cell("info", "event_name")
        new = batches.groupBy("rowkey", "batch_id").agg(F.max(name).alias("event_name"))
        first, last = batches.agg(F.min("rowkey"), F.max("rowkey")).first()
        before = self._rows(f for f in files if f.touches(first, last)).where(F.col("batch_id") < first_id)
        old = resolve_latest(before.join(batches.select("rowkey").distinct(), "rowkey", "left_semi")).select(
            "rowkey", "batch_id", name.alias("event_name"))
        earlier = Window.partitionBy("rowkey").orderBy("batch_id")
        steps = new.unionByName(old).withColumns({
            "change": F.when(F.lag("batch_id").over(earlier).isNull(), "new").otherwise("changed"),
            "old_event_name": F.lag("event_name").over(earlier)})
        return steps.where((F.col("batch_id") >= first_id) & (
            (F.col("change") == "new") | ~F.col("event_name").eqNullSafe(F.col("old_event_name")))).select(
            "batch_id", "rowkey", "change", "old_event_name", "event_name")

    def change_log(self) -> DataFrame:
        """What each logged batch changed: ``batch_id, rowkey, change, old_event_name, event_name``.

        ``change`` is ``new`` for a key that no earlier batch had and ``changed`` for one whose
        event name became another; a key written again with the same name is absent.
        """
        columns = ("batch_id", "rowkey", "change", "old_event_name", "event_name")
        schema = "batch_id long, " + ", ".join(f"{c} string" for c in columns[1:])
        return self.spark.read.schema(schema).parquet(f"{self.path}/_changes").select(*columns)

    def _due(self, files: list[File]) -> tuple[int, list[File]] | None:
        """A level that has grown too large, and the files of it to merge into the next."""
        fresh = [f for f in files if f.level == 0]
        if len({f.batch for f in fresh}) >= self.level_runs:
            return 0, fresh
        for level in sorted({f.level for f in files} - {0}):
            own = sorted((f for f in files if f.level == level), key=lambda f: f.batch)
            over = sum(f.rows for f in own) - self.file_rows * self.level_runs ** level
            if over > 0:  # the files longest unchanged go, until the rest fits
                return level, [f for i, f in enumerate(own) if sum(g.rows for g in own[:i]) < over]
        return None

    def compact(self) -> int:
        """Merge levels that have grown too large, keeping the latest write of each key; returns the number of merges."""
        merges = 0
        while due := self._due(files := self.files()):
            level, moving = due
            touched = [f for f in files if f.level == level + 1 and any(f.touches(m.first, m.last) for m in moving)]
            merged, version = sorted([*moving, *touched], key=lambda f: f.first), self.version()
            # files whose ranges overlap, directly or through others, form one part; between two parts
            # there may be a file that stays, so no new file spans both
            part, parts, reach = 0, {}, merged[0].last
            for f in merged:
                part, reach = (part + 1, f.last) if f.first > reach else (part, max(reach, f.last))
                parts[f] = part
            latest = self._marked(parts, "part").groupBy("part", "rowkey").agg(F.max_by(F.struct(*COLUMNS[1:]), _order()).alias("r"))
            new = self._write(latest.select("rowkey", "r.*", "part"), level + 1, "part")
            self._publish(version, [*[f for f in files if f not in merged], *new])
            merges += 1
        return merges

    def erase(self, members: Iterable[str]) -> int:
        """Erase all rows of members under both keys, overwritten rows too; returns the number of files rewritten.

        Only files that hold such a row are written anew, each on its own, so levels stay as they
        are.  Erased rows are gone from storage once the replaced files are.
        """
        version, files = self.version(), self.files()
        named = self.spark.createDataFrame([(m,) for m in sorted(set(members))], "member string")
        rows = self._marked({f: i for i, f in enumerate(files)}, "number").withColumn("member", owner())
        held = {r.number for r in rows.join(named, "member", "left_semi").select("number").distinct().collect()}
        if not held:
            return 0
        kept = self._marked({f: i for i, f in enumerate(files) if i in held}, "number").withColumn("member", owner())
        kept = self._write(kept.join(named, "member", "left_anti").select(*COLUMNS, "number"), 0, "number")
        source = lambda f: files[int(f.file.split("/number=")[1].split("/")[0])]
        self._publish(version, [*[f for i, f in enumerate(files) if i not in held],
                                *[replace(f, level=source(f).level, batch=source(f).batch) for f in kept]])
        return len(held)

    def repair(self) -> DataFrame:
        """Give every event both its keys with the same content, that of the later write of the two.

        Returns ``rowkey, repair`` for every key of the table: ``added``, ``changed`` if it had
        another event name before, or ``kept``.  Keys of neither form stay as they are.
        """
        version, files = self.version(), self.files()
        had = resolve_latest(self._rows(files)).select("rowkey", F.struct(*COLUMNS[1:]).alias("r"), _order().alias("o"))
        best = had.groupBy(owner().alias("member"), event_digits().alias("digits")).agg(
            F.max_by(F.struct("r", "o"), "o").alias("best")).where("member is not null")
        twins = best.select(F.explode(F.array(F.concat(F.lit("m"), "member", "digits"),
                                              F.concat("digits", F.lit("m"), "member"))).alias("rowkey"), "best")
        name = lambda c: F.col(f"{c}.r.cells")["info"]["event_name"]
        state = stored(twins.join(had.select("rowkey", F.struct("r", "o").alias("old")), "rowkey", "left").select(
            "rowkey", "best.r", F.when(F.col("old").isNull(), "added").when(~name("best").eqNullSafe(name("old")), "changed")
            .otherwise("kept").alias("repair"), (~F.col("best.o").eqNullSafe(F.col("old.o"))).alias("differs")), "repair")
        new = self._write(state.where("differs").select("rowkey", "r.*"), 0)
        if new:  # these rows keep the batches they came with, so they are no batch of their own
            self._publish(version, [*files, *[replace(f, batch=-1) for f in new]])
        others = had.where(owner().isNull()).select("rowkey", F.lit("kept").alias("repair"))
        return state.select("rowkey", "repair").unionByName(others)
