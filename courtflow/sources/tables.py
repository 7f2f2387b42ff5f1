"""Input tables: declared schemas and readers.

Every input is read with a declared ``StructType`` so that a job never
depends on schema inference, and so that a projection reads only the columns
it names (Parquet column pruning) while filters reach the scan.

Event tables keep every value as text, the way the source stores them.

A data location is a folder of Parquet files (``<dir>/<table>.parquet``), a
catalog database written ``catalog:<db>`` whose tables are read as
``<db>.<table>`` (warehouse tables, Hive-backed when deployed), or a
``TableSource`` object such as ``sources.jdbc.JdbcTables`` for relations in a
remote database.  All give the same columns in the same order, so every
report runs on any of them.
"""

from __future__ import annotations

from typing import Protocol, Union

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _text(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


SCHEMAS: dict[str, T.StructType] = {
    # Access cards.
    "ic_card": _text(
        "rowkey", "cardtype", "owneruuid", "ownertypetext", "courtid", "cardstatustext", "updatetime"
    ),
    # Parking stays, one row per exit.
    "car_parking": _text(
        "rowkey", "carnum", "stoptime", "intime", "outtime", "courtid", "entermodetext",
        "exitmodetext", "carporttypetext", "consumemoney", "payedmoney",
    ),
    # Device permissions granted to persons.
    "device_auth": _text(
        "rowkey", "usertype", "devicename", "subdevicename", "credencetype", "courtuuid", "updatetime"
    ),
    # Door and gate passages.
    "device_access": _text(
        "rowkey", "courtuuid", "userid", "usertype", "devicename", "updatetime", "description"
    ),
    # App payment orders.
    "payment_order": T.StructType([
        T.StructField("out_trade_no", T.StringType(), True),
        T.StructField("payment_type", T.IntegerType(), True),
        T.StructField("court_uuid", T.StringType(), True),
    ]),
    # Payments made against orders.
    "payment_record": T.StructType([
        T.StructField("out_trade_no", T.StringType(), True),
        T.StructField("pay_time", T.TimestampNTZType(), True),
        T.StructField("total_amount", T.StringType(), True),
    ]),
    # Community list.
    "base_court": T.StructType([
        *[T.StructField(n, T.StringType(), True) for n in ("uuid", "name", "province", "city", "district")],
        T.StructField("update_time", T.TimestampNTZType(), True),
    ]),
    # Organisation tree.
    "erp_org": T.StructType([
        *[T.StructField(n, T.StringType(), True) for n in (
            "uuid", "name", "parent_uuid", "description", "court_uuid", "court_name", "org_type")],
        T.StructField("update_time", T.TimestampNTZType(), True),
        T.StructField("delete_flag", T.IntegerType(), True),
    ]),
    # Car-gate message topic, in the shape a message-broker source delivers it.
    "car_messages": T.StructType([
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


CATALOG_PREFIX = "catalog:"


class TableSource(Protocol):
    """Anything that reads an input table by name, with its declared columns."""

    def read(self, spark: SparkSession, name: str) -> DataFrame: ...


Location = Union[str, TableSource]


def conform(df: DataFrame, name: str) -> DataFrame:
    """The declared columns of table ``name``, in order and with declared types."""
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in SCHEMAS[name]])


def catalog_location(database: str) -> str:
    """The data location naming catalog database ``database``."""
    return CATALOG_PREFIX + database


def read_table(spark: SparkSession, data_dir: Location, name: str) -> DataFrame:
    """Read table ``name`` from a Parquet folder, a ``catalog:<db>`` location or a ``TableSource``."""
    if not isinstance(data_dir, str):
        return data_dir.read(spark, name)
    if data_dir.startswith(CATALOG_PREFIX):
        return read_catalog_table(spark, f"{data_dir[len(CATALOG_PREFIX):]}.{name}", name)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_catalog_table(spark: SparkSession, qualified_name: str, schema_name: str) -> DataFrame:
    """Read a catalog table (``db.table``) as the declared columns, in order and with declared types.

    The column list doubles as the projection, so pruning and pushed
    filters still apply; a type differing from the declaration is cast.
    """
    return conform(spark.table(qualified_name), schema_name)


def register_views(spark: SparkSession, data_dir: Location, names: list[str] | None = None) -> list[str]:
    """Register input tables as temporary views under their own names, for SQL users.

    ``spark.sql("SELECT ... FROM car_parking ...")`` then reads the declared
    columns of the location, with the same pushdown as the DataFrame readers.
    """
    names = list(names or SCHEMAS)
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return names


class RoutedTables:
    """A data location that reads some tables from other locations.

    For example event tables from the warehouse and payment and community
    tables from an operations database:
    ``RoutedTables("catalog:community", {"payment_record": remote, ...})``.
    """

    def __init__(self, default: Location, routes: dict[str, Location]):
        self.default = default
        self.routes = dict(routes)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return read_table(spark, self.routes.get(name, self.default), name)
