"""Stored tables in Spark's catalog, replaced or extended by one statement each.

A table is a view over a partitioned Parquet table. New rows are written to
a folder of their own first, which nobody reads yet, and are then made
visible by one catalog statement: `ALTER TABLE ... ADD PARTITION` for rows
that are added, `CREATE OR REPLACE VIEW` for a new content. A job that dies
before that statement leaves the table as it was, on object stores too, and
can be run again.

Any reader of the catalog can query the tables by name. To keep them beyond
one application, the session needs a lasting catalog, such as a Hive
metastore. Folders of replaced contents stay where they are, for readers
that still use them; the storage's own clean-up may drop them later.

Packed rows and texts (`ordermart.functions.repeats`) are stored as they are,
and the table shows every row and text that they stand for.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart.functions.repeats import PACKED_TEXT, REPEATS, copy_numbers, packed_texts, row_count, text_of, unpacked

#: Partition column: every write is one partition, and later ones have higher numbers.
LOAD = "seg"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def use_checkpoint_dir(spark: SparkSession) -> str:
    """Make DataFrame.checkpoint() write below the configured checkpoint folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark))
    return sc.getCheckpointDir()


def fresh_store(spark: SparkSession, label: str = "store") -> "TableStore":
    """A new, empty store in a folder of its own below the checkpoint folder."""
    return TableStore(spark, f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}")


class TableStore:
    """The tables of one catalog database, with their files below one folder.

    Without a name, the database is named after the folder. One writer at a
    time is assumed for each table.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or f"store_{hashlib.sha256(self.root.encode()).hexdigest()[:16]}"
        spark.sql(f"create database if not exists `{self.database}` location '{self.root}'")

    # -- looking up ------------------------------------------------------
    def _named(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def _property(self, table: str, name: str) -> str | None:
        if not self.spark.catalog.tableExists(self._named(table)):
            return None
        return self.spark.sql(f"show tblproperties {self._named(table)} ('{name}')").first()["value"]

    def _content(self, table: str) -> str | None:
        """The partitioned table that the view `table` shows; None if it was never written."""
        return self._property(table, "content")

    def _loads(self, content: str | None) -> list[int]:
        if content is None:
            return []
        return sorted(int(r[0].removeprefix(f"{LOAD}=")) for r in self.spark.sql(f"show partitions {self._named(content)}").collect())

    def exists(self, table: str) -> bool:
        return bool(self._loads(self._content(table)))

    def segment_count(self, table: str) -> int:
        """How many writes the table's rows come from since it was last replaced."""
        return len(self._loads(self._content(table)))

    def commit_id(self, table: str) -> str | None:
        """Names the newest write to a table by how often it was replaced and then added to; None if never written."""
        writes = self.segment_count(table)
        return f"{self._property(table, 'version')}.{writes}" if writes else None

    # -- reading ---------------------------------------------------------
    def _rows(self, content: str, loads: list[int]) -> DataFrame:
        """The rows of these writes. Files are named here and now, so later writes don't show up."""
        reader = self.spark.read.schema(self.spark.table(self._named(content)).schema).option("basePath", f"{self.root}/{content}")
        return reader.parquet(*[f"{self.root}/{content}/{LOAD}={n}" for n in loads])

    def read(self, table: str, schema: StructType | None = None, packed: bool = False) -> DataFrame | None:
        """The rows of a table as of now, or None when it has never been written; `packed` if they are stored so."""
        rows = self.read_with_segment(table, packed)
        return rows if rows is None else rows.select(*schema.names) if schema is not None else rows.drop(LOAD)

    def read_with_segment(self, table: str, packed: bool = False) -> DataFrame | None:
        """The rows with the number of the write that they come from (column ``seg``)."""
        content = self._content(table)
        loads = self._loads(content)
        if not loads:
            return None
        rows = self._rows(content, loads)
        return rows if packed else unpacked(rows)

    def read_latest_segment(self, table: str) -> DataFrame | None:
        """The rows of the newest write only."""
        content = self._content(table)
        loads = self._loads(content)
        return unpacked(self._rows(content, loads[-1:]).drop(LOAD)) if loads else None

    def count(self, table: str) -> int | None:
        """Row count of a table, None if it has never been written."""
        df = self.read(table, packed=True)
        return None if df is None else row_count(df)

    # -- writing ---------------------------------------------------------
    def _next_load(self, content: str | None = None) -> int:
        """A number above all before, and never given twice, as a stopped write may have left files under it."""
        return max([time.time_ns() // 1000, *(n + 1 for n in self._loads(content)[-1:])])

    def _write(self, df: DataFrame, content: str, load: int) -> str:
        path = f"{self.root}/{content}/{LOAD}={load}"
        df.write.parquet(path)
        return path

    def _as_stored(self, df: DataFrame, content: str | None) -> DataFrame:
        """`df`, unpacked if it is to join rows that aren't packed."""
        if content is None:
            return df
        stored = self.spark.table(self._named(content))
        return df if REPEATS in stored.columns or packed_texts(stored) else unpacked(df)

    def _create(self, content: str, schema: StructType) -> None:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        self.spark.sql(f"create table {self._named(content)} ({columns}, {LOAD} bigint) using parquet "
                       f"partitioned by ({LOAD}) location '{self.root}/{content}'")

    def _commit(self, table: str, statement: str) -> None:
        """Run the one statement that makes new rows of `table` visible."""
        self.spark.sql(statement)

    def _add(self, table: str, content: str, load: int) -> None:
        self._commit(table, f"alter table {self._named(content)} add partition ({LOAD} = {load})")

    def _show(self, table: str, content: str, schema: StructType) -> None:
        """Let `table` show another content; the catalog forgets the one before, and its files stay."""
        before = self._content(table)
        version = int(self._property(table, "version") or 0) + 1
        columns = ", ".join(f"{text_of(f'`{f.name}`')} as `{f.name}`" if f.dataType.simpleString() == PACKED_TEXT else f"`{f.name}`"
                            for f in schema.fields if f.name != REPEATS)
        every = f" lateral view explode({copy_numbers(f'coalesce({REPEATS}, 1)')}) as _copy" if REPEATS in schema.names else ""
        self._commit(table, f"create or replace view {self._named(table)} tblproperties ('content' = '{content}', 'version' = '{version}') "
                            f"as select {columns} from {self._named(content)}{every}")
        if before:
            self.spark.sql(f"drop table {self._named(before)}")

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Make `df` the whole new content of `table`; returns the stored rows."""
        content, load = f"{table}_{uuid.uuid4().hex[:12]}", self._next_load()
        self._write(df, content, load)
        self._create(content, df.schema)
        self.spark.sql(f"alter table {self._named(content)} add partition ({LOAD} = {load})")
        self._show(table, content, df.schema)
        return self.read(table)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Add `df` to the rows of `table`, creating it if needed; returns the stored rows."""
        content = self._content(table)
        if content is None:
            return self.replace(table, df)
        load = self._next_load(content)
        self._write(self._as_stored(df, content), content, load)
        self._add(table, content, load)
        return self.read(table)

    def append_if_any(self, table: str, df: DataFrame) -> int:
        """Add `df` to `table` unless it is empty; returns the number of rows added.

        The batch is computed once: its rows are counted in the written
        files, and an empty batch's files are removed again.
        """
        known = self._content(table)
        df = self._as_stored(df, known)
        content = known or f"{table}_{uuid.uuid4().hex[:12]}"
        load = self._next_load(known)
        path = self._write(df, content, load)
        n = row_count(self.spark.read.schema(df.schema).parquet(path))
        if not n:
            folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        elif known:
            self._add(table, content, load)
        else:
            self._create(content, df.schema)
            self.spark.sql(f"alter table {self._named(content)} add partition ({LOAD} = {load})")
            self._show(table, content, df.schema)
        return n

    def append_parts(self, table: str, df: DataFrame, part: str, parts: int) -> None:
        """Add `df` as `parts` partitions, those of the rows with `part` 0, 1 and so on; none may be without rows.

        One job writes them and one statement shows them.
        """
        content = self._content(table)
        df = self._as_stored(df, content)
        schema = df.drop(part).schema
        if content is None:
            content = f"{table}_{uuid.uuid4().hex[:12]}"
            self._create(content, schema)
            self._show(table, content, schema)
        first = self._next_load(content)
        numbered = df.withColumn(LOAD, F.col(part) + F.lit(first)).drop(part)
        numbered.write.mode("append").partitionBy(LOAD).parquet(f"{self.root}/{content}")
        every = " ".join(f"partition ({LOAD} = {load})" for load in range(first, first + parts))
        self._commit(table, f"alter table {self._named(content)} add {every}")

    def compact(self, table: str, max_segments: int = 1) -> bool:
        """Rewrite `table` as one partition if it has more than `max_segments`; many small ones slow down reading."""
        if self.segment_count(table) <= max_segments:
            return False
        self.replace(table, self.read(table, packed=True))
        return True
