"""Bucketed Spark catalog tables that can be queried by name in SQL and joined on barcode without a shuffle.

Each load is written to its own folder. The table's catalog location is updated only after the write completes,
so the location never contains stale rows and a failed load leaves the table unchanged::

    plate/load-3f2a.../part-..._00017.c000.snappy.parquet
    plate/_table.sql

``_table.sql`` holds the DDL for the current load, for sessions that do not share the writer's catalog.
"""

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline import storage
from assayline.feeds import Feed
from assayline.functions.values import barcode

BARCODE = "barcode"
NUM_BUCKETS = 16

# Table property that marks a table as published by this library. Its value is a hash of the schema and bucket spec.
_LAYOUT_PROPERTY = "assayline.layout"


class CatalogTable:
    """The catalog table ``name``, stored under ``folder``, with a feed's columns plus a ``barcode`` join key.

    Tables that will be joined need the same number of ``buckets``. A join runs one task per bucket, so use about
    one bucket per gigabyte of the largest table.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        folder: str,
        feed: Feed,
        buckets: int = NUM_BUCKETS,
    ):
        self.spark = spark
        self.name = name
        self.feed = feed
        self.buckets = buckets
        self.folder = storage.qualify_path(spark, folder)
        self._own_loads: set[str] = set()

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Make typed, stamped ``rows`` the whole content, and return it. A table of another writer is refused."""
        published_hash = self._published_layout()
        keyed_rows = rows.select(
            *self.feed.types, barcode(self.feed.sample_column).alias(BARCODE)
        )
        location = storage.join(self.folder, f"load-{uuid.uuid4().hex}")
        self._own_loads.add(location)
        schema_ddl = write_bucketed(
            keyed_rows, location, [BARCODE], self.buckets
        ).schema.toDDL()

        layout_ddl = f"({schema_ddl}) USING parquet CLUSTERED BY ({BARCODE}) SORTED BY ({BARCODE}) INTO {self.buckets} BUCKETS"
        layout_hash = hashlib.sha256(layout_ddl.encode()).hexdigest()
        location_ddl = f"LOCATION {_quote_sql_string(location)}"
        create_ddl = f"CREATE TABLE {self.name} {layout_ddl} {location_ddl} TBLPROPERTIES ('{_LAYOUT_PROPERTY}' = '{layout_hash}')"
        if published_hash == layout_hash:
            self.spark.sql(f"ALTER TABLE {self.name} SET {location_ddl}")
        elif published_hash:
            self._declare_anew(create_ddl)
        else:
            self.spark.sql(create_ddl)
        self.spark.catalog.refreshTable(self.name)
        with storage.create_file(storage.join(self.folder, "_table.sql")) as sink:
            sink.write(create_ddl.encode())
        return self.read()

    def expire(self) -> list[str]:
        """Delete superseded and failed loads written by this instance. Readers still using them will fail.

        Loads from other runs are never deleted. Those that are not current are returned for a retention job to remove.
        """
        location_info = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").filter(
            "col_name = 'Location'"
        )
        current_load = location_info.first()["data_type"].rpartition("/")[2]
        names = (entry.base_name for entry in storage.list_folder(self.folder))
        superseded = {
            storage.join(self.folder, name)
            for name in names
            if name.startswith("load-") and name != current_load
        }
        for load_path in superseded & self._own_loads:
            storage.remove_folder(load_path)
        return sorted(superseded - self._own_loads)

    def _declare_anew(self, create_ddl: str) -> None:
        """Other columns or buckets need a new entry. If the catalog refuses it, the earlier one is put back."""
        previous_ddl = self.spark.sql(f"SHOW CREATE TABLE {self.name}").first()[0]
        self.spark.sql(f"DROP TABLE {self.name}")
        try:
            self.spark.sql(create_ddl)
        except Exception:
            self.spark.sql(previous_ddl)
            raise

    def _published_layout(self) -> str | None:
        if not self.spark.catalog.tableExists(self.name):
            return None
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())
        if _LAYOUT_PROPERTY not in properties:
            raise ValueError(
                f"{self.name} exists and was not published by this library"
            )
        return properties[_LAYOUT_PROPERTY]


def write_bucketed(
    rows: DataFrame, folder: str, key: Sequence[str], buckets: int
) -> DataFrame:
    """Write ``rows`` to a new folder, bucketed and sorted by ``key``, and return a DataFrame for bucketed joins.

    Rows are rebalanced by bucket first; otherwise each task would write a file for every bucket. Adaptive query
    execution splits a skewed bucket, such as the one holding null keys, across several tasks.
    """
    spark = rows.sparkSession
    name = f"assayline_{uuid.uuid4().hex}"
    rebalanced = rows.withColumn("_bucket", F.pmod(F.hash(*key), F.lit(buckets))).hint(
        "rebalance", "_bucket"
    )
    try:
        rebalanced.drop("_bucket").write.bucketBy(buckets, *key).sortBy(
            *key
        ).saveAsTable(name, "parquet", path=folder)
        return spark.table(name)
    finally:
        # A table with an explicit path is external, so this removes the catalog entry but keeps the data files.
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
