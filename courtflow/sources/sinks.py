"""Report sinks: where daily jobs publish their reports.

Every sink offers three loads:

* ``full``        - the target keeps its definition and ends up holding
                    exactly the new rows;
* ``incremental`` - new rows are appended beside the old ones, with no key
                    and no de-duplication;
* days            - rows carry the day that they load in ``load_date``, and
                    replace the rows of one day or of a range of days (a day
                    without new rows is cleared too), so a rerun never
                    appends a second copy.

Old rows leave a target through the target's own operations (``INSERT
OVERWRITE`` of a catalog table, ``DELETE`` in a database); no sink deletes
files itself.

A report is always computed before its target is touched: it is first
written to a staging folder under the shared checkpoint folder, and only the
staged rows are loaded.  A failing computation therefore leaves the old rows
in place, and a failing clear raises instead of being ignored.
"""

from __future__ import annotations

import re
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from courtflow.functions.text import lit
from courtflow.operators.cleaning import FULL, INCREMENTAL, LOAD_DATE, check_mode
from courtflow.sources.workspace import new_work_folder

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")
_DAY = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def identifier(name: str) -> str:
    """A table or database name checked to be a plain identifier (never spliced unchecked)."""
    if not _IDENTIFIER.match(name or ""):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def day_literal(day: str) -> str:
    if not _DAY.match(day or ""):
        raise ValueError(f"load_date must be yyyy-MM-dd, not {day!r}")
    return day


def stage(df: DataFrame, purpose: str = "staged") -> tuple[DataFrame, int]:
    """Compute ``df`` once into a new folder of the shared work area; return it re-read and its row count.

    The row count is observed while the rows are written, so it costs no
    extra pass.
    """
    spark = df.sparkSession
    path = new_work_folder(spark, purpose)
    seen = Observation(f"{purpose}-{uuid.uuid4().hex[:8]}")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    return spark.read.parquet(path), int(seen.get["rows"])


class ReportSink:
    """Base class: subclasses read, probe and load staged rows; the public loads are shared."""

    def write(self, table: str, df: DataFrame, mode: str = FULL, load_date: str | None = None) -> int:
        """Load ``df`` into ``table``; returns the number of rows written.

        With ``load_date`` the rows carry that day: an incremental load replaces
        the day's rows only.  A full load still replaces all rows; an existing
        target without such a column keeps its definition and takes them without the day.
        """
        identifier(table)
        check_mode(mode)
        if load_date is not None:
            df = df.select(F.lit(day_literal(load_date)).alias(LOAD_DATE), *df.columns)
        staged, rows = stage(df, f"stage-{table}")
        if load_date is not None and (mode != FULL or not self.exists(table)):
            self._replace_days(table, staged, load_date, load_date)
        elif mode == FULL:
            self._replace_all(table, staged)
        else:
            self._append(table, staged)
        return rows

    def replace_days(self, table: str, df: DataFrame, first_day: str, last_day: str) -> int:
        """Replace the rows of all days from ``first_day`` to ``last_day`` by ``df``, which tells each row's ``load_date``."""
        day_literal(first_day), day_literal(last_day)
        staged, rows = stage(df, f"stage-{identifier(table)}")
        self._replace_days(table, staged, first_day, last_day)
        return rows

    def merge(self, table: str, updates: DataFrame, keys: list[str]) -> int:
        """Merge ``updates`` into ``table`` by ``keys``: matching rows are replaced, others inserted.

        The merged table is computed and staged before the target is
        replaced (a table cannot be overwritten while it is being read), so
        a failure leaves the old rows; merging the same updates again
        changes nothing.  Returns the number of update rows.
        """
        identifier(table)
        staged_updates, rows = stage(updates, f"merge-{table}")
        if not self.exists(table):
            self._append(table, staged_updates)
            return rows
        current = self.read(table)
        kept = current.join(staged_updates.select(*keys).distinct(), keys, "left_anti")
        merged, _ = stage(kept.unionByName(staged_updates.select(*current.columns)), f"merged-{table}")
        self._replace_all(table, merged)
        return rows

    def exists(self, table: str) -> bool:
        raise NotImplementedError

    def read(self, table: str) -> DataFrame:
        raise NotImplementedError

    def _replace_all(self, table: str, staged: DataFrame) -> None:
        raise NotImplementedError

    def _append(self, table: str, staged: DataFrame) -> None:
        raise NotImplementedError

    def _replace_days(self, table: str, staged: DataFrame, first_day: str, last_day: str) -> None:
        raise NotImplementedError


class CatalogSink(ReportSink):
    """Report tables in a database of the session catalog (Hive metastore when deployed).

    A full load is ``INSERT OVERWRITE``: the table, its schema and its
    properties stay; only the rows change.  Loads by day need a table
    partitioned by ``load_date``; one that is not yet is replaced by a
    partitioned copy, and kept under a new name.
    """

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = identifier(database)
        where = f" LOCATION {lit(location)}" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}{where}")

    def qualified(self, table: str) -> str:
        return f"{self.database}.{identifier(table)}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))

    def _columns(self, table: str, staged: DataFrame) -> DataFrame:
        return staged.select(*self.spark.table(self.qualified(table)).columns)

    def _replace_all(self, table: str, staged: DataFrame) -> None:
        if not self.exists(table):
            staged.write.format("parquet").saveAsTable(self.qualified(table))
            return
        self._columns(table, staged).write.insertInto(self.qualified(table), overwrite=True)

    def _append(self, table: str, staged: DataFrame) -> None:
        if not self.exists(table):
            staged.write.format("parquet").saveAsTable(self.qualified(table))
            return
        self._columns(table, staged).write.insertInto(self.qualified(table), overwrite=False)

    def _replace_days(self, table: str, staged: DataFrame, first_day: str, last_day: str) -> None:
        name = self.qualified(table)
        if not self.exists(table):
            staged.limit(0).write.format("parquet").partitionBy(LOAD_DATE).saveAsTable(name)
        elif LOAD_DATE not in partition_columns(self.spark, name):
            self._partition_by_day(table)
        held = [r[0].removeprefix(f"{LOAD_DATE}=") for r in self.spark.sql(f"SHOW PARTITIONS {name}").collect()]
        loaded = {r[0] for r in staged.select(LOAD_DATE).distinct().collect()}  # one value a day
        overwrite_partitions(self._columns(table, staged), name)
        for day in held:
            if first_day <= day <= last_day and day not in loaded:
                clear_partition(self.spark, name, LOAD_DATE, day)

    def _partition_by_day(self, table: str) -> None:
        """Put a copy partitioned by ``load_date`` in the table's place; its rows keep their day, or have none."""
        name = self.qualified(table)
        before = f"{name}_before_{uuid.uuid4().hex[:8]}"
        self.spark.sql(f"ALTER TABLE {name} RENAME TO {before}")
        rows = self.spark.table(before)
        if LOAD_DATE not in rows.columns:
            rows = rows.withColumn(LOAD_DATE, F.lit(None).cast("string"))
        try:
            rows.write.format("parquet").partitionBy(LOAD_DATE).saveAsTable(name)
        except Exception:
            self.spark.sql(f"ALTER TABLE {before} RENAME TO {name}")
            raise


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def overwrite_partitions(df: DataFrame, table: str, others_stay: bool = True) -> None:
    """Replace the partitions of a catalog table that ``df`` has rows for; all others stay, or are emptied.

    The setting for this holds for a whole session, so the load gets a session of its own and
    cannot disturb full loads that run beside it.
    """
    session = df.sparkSession.newSession()
    days = ", ".join(f"`{c}`" for c in partition_columns(session, table))
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic" if others_stay else "static")
    session.conf.set("hive.exec.dynamic.partition.mode", "nonstrict")
    view = f"load_{uuid.uuid4().hex}"
    df.createGlobalTempView(view)
    try:
        # Rows of a partition come together first, so that it gets few files; a large one is still shared by tasks.
        session.sql(f"INSERT OVERWRITE TABLE {table} SELECT /*+ REBALANCE({days}) */ * FROM global_temp.{view}")
    finally:
        session.catalog.dropGlobalTempView(view)
        df.sparkSession.catalog.refreshTable(table)  # it may remember the files from before


def clear_partition(spark: SparkSession, table: str, column: str, value: str) -> None:
    """Leave one partition of a catalog table without rows."""
    others = ", ".join(["NULL"] * (len(spark.table(table).columns) - 1))
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({column} = {lit(value)}) SELECT {others} WHERE false")


class JdbcSink(ReportSink):
    """Report tables in a relational database reached over JDBC.

    ``options`` carry the URL, driver and credentials and always come from
    the caller.  Rows are first written to a new table beside the target.  One
    transaction then deletes the old rows and takes in the new ones, so readers
    never see a half-filled target, and a load that fails leaves the old rows.
    The target is neither dropped nor truncated: its definition stays, and an
    account needs no right to do so.  A missing target is created.
    """

    ATTEMPTS = 3

    def __init__(self, spark: SparkSession, options: dict[str, str], write_partitions: int | None = None):
        self.spark = spark
        self.options = dict(options)
        self.write_partitions = write_partitions

    def read(self, table: str) -> DataFrame:
        return self.spark.read.format("jdbc").options(**self.options).option("dbtable", identifier(table)).load()

    def exists(self, table: str) -> bool:
        """Whether the database lists the table; a database that cannot be asked raises."""
        with self._connection() as conn:
            meta = conn.getMetaData()
            name = identifier(table)
            if meta.storesUpperCaseIdentifiers():
                name = name.upper()
            elif meta.storesLowerCaseIdentifiers():
                name = name.lower()
            listed = meta.getTables(conn.getCatalog(), conn.getSchema(), name, None)
            while listed.next():  # an underscore in the name also matches other letters
                if listed.getString("TABLE_NAME") == name:
                    return True
            return False

    @contextmanager
    def _connection(self):
        """A connection of the driver process, with the same driver and options Spark uses for the writes.

        Spark registers the driver class, so that one passed with ``--jars`` is found too.
        """
        jvm = self.spark.sparkContext._gateway.jvm
        props = jvm.java.util.Properties()
        for k, v in self.options.items():
            if k not in ("url", "dbtable", "query"):
                props.setProperty(k, str(v))
        if driver := self.options.get("driver"):
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(driver)
        conn = jvm.java.sql.DriverManager.getConnection(self.options["url"], props)
        try:
            yield conn
        finally:
            conn.close()

    def execute(self, *statements: str) -> None:
        """Run statements on the target database in one transaction, which Spark's JDBC source cannot; errors are raised."""
        with self._connection() as conn:
            conn.setAutoCommit(False)
            try:
                for statement in statements:
                    run = conn.createStatement()
                    run.executeUpdate(statement)
                    run.close()
                conn.commit()
            except Exception:
                conn.rollback()
                raise

    def quote_column(self, name: str) -> str:
        """A column name quoted as Spark quotes it when it creates a table (case kept)."""
        mark = "`" if self.options.get("url", "").startswith("jdbc:mysql") else '"'
        return f"{mark}{identifier(name)}{mark}"

    def _write_rows(self, table: str, rows: DataFrame) -> None:
        if self.write_partitions:
            rows = rows.coalesce(self.write_partitions)
        writer = rows.write.format("jdbc").options(**self.options).option("dbtable", identifier(table))
        if LOAD_DATE in rows.columns:
            writer = writer.option("createTableColumnTypes", f"{LOAD_DATE} VARCHAR(10)")
        writer.mode("append").save()

    def _held_columns(self, table: str) -> dict[str, str]:
        """The target's column names by their lower-case form."""
        return {c.lower(): c for c in self.read(table).columns}

    def _load(self, table: str, staged: DataFrame, clear: str | None) -> None:
        """Fill a new table beside the target, then run ``clear`` and take in its rows, all or nothing."""
        if not self.exists(table):
            self._write_rows(table, staged.limit(0))
        held = self._held_columns(table)
        missing = [c for c in staged.columns if c.lower() not in held]
        if missing:
            raise ValueError(f"{table} has no column {', '.join(missing)}")
        columns = ", ".join(self.quote_column(held[c.lower()]) for c in staged.columns)
        no_rows = "WHERE 1 = 0" if self.options["url"].startswith("jdbc:mysql") else "WITH NO DATA"
        expected = staged.count()
        for _ in range(self.ATTEMPTS):
            beside = f"{table}_load_{uuid.uuid4().hex[:8]}"
            self.execute(f"CREATE TABLE {beside} AS SELECT {columns} FROM {table} {no_rows}")
            try:
                self._write_rows(beside, staged)
                if self.read(beside).count() == expected:
                    self.execute(*[clear] if clear else [], f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {beside}")
                    return
            finally:
                self.execute(f"DROP TABLE {beside}")
        # A task that is repeated after a lost executor may have written its rows before.
        raise RuntimeError(f"{table}: rows arrived more than once in each of {self.ATTEMPTS} attempts; old rows are untouched")

    def _replace_all(self, table: str, staged: DataFrame) -> None:
        if LOAD_DATE in staged.columns and LOAD_DATE not in self._held_columns(table):
            staged = staged.drop(LOAD_DATE)
        self._load(table, staged, f"DELETE FROM {identifier(table)}" if self.exists(table) else None)

    def _append(self, table: str, staged: DataFrame) -> None:
        self._load(table, staged, None)

    def _replace_days(self, table: str, staged: DataFrame, first_day: str, last_day: str) -> None:
        """An existing table without ``load_date`` gets that column; its earlier rows have no day."""
        held = self._held_columns(table) if self.exists(table) else {LOAD_DATE: LOAD_DATE}
        day = self.quote_column(held.get(LOAD_DATE, LOAD_DATE))
        if LOAD_DATE not in held:
            self.execute(f"ALTER TABLE {table} ADD COLUMN {day} VARCHAR(10)")
        self._load(table, staged, f"DELETE FROM {table} WHERE {day} BETWEEN '{day_literal(first_day)}' AND '{day_literal(last_day)}'")


__all__ = ["CatalogSink", "JdbcSink", "ReportSink", "FULL", "INCREMENTAL", "LOAD_DATE", "stage"]
