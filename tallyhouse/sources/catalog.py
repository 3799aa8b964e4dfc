"""Tables registered in the Spark catalog, where Spark tracks bucketing metadata.

Each table's location, schema and bucketing are also saved in a metadata file alongside its data.
A table missing from the catalog is re-registered from that file, so a database persists across
sessions without a metastore, and an interrupted catalog update loses no data.
"""

import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.sources import files, scratch

_LAYOUTS = "_layouts"


@dataclass(frozen=True)
class Bucketing:
    """Bucket spec: rows are hashed on `column` into `buckets` buckets and sorted by it per file."""

    column: str
    buckets: int

    def bucket(self) -> Column:
        """Return an expression for the bucket ID that Spark assigns to a row."""
        return F.pmod(F.hash(self.column), F.lit(self.buckets))

    def clause(self) -> str:
        """Return the bucketing clause of a CREATE TABLE statement."""
        column = _quote_identifier(self.column)
        return (
            f"CLUSTERED BY ({column}) SORTED BY ({column}) INTO {self.buckets} BUCKETS"
        )


@dataclass(frozen=True)
class Database:
    """A catalog database of Parquet tables."""

    spark: SparkSession
    name: str

    @classmethod
    def fresh(cls, spark: SparkSession, location: str | None = None) -> "Database":
        """Create a uniquely named database at `location`, by default a new shared scratch path."""
        name = f"tallyhouse_{uuid.uuid4().hex}"
        return cls(spark, name).create(
            location or scratch.new_scratch_path(spark, "database")
        )

    @classmethod
    def at(cls, spark: SparkSession, storage_root: str | None, name: str) -> "Database":
        """Get or create a database under `storage_root`, by default Spark's warehouse directory."""
        return cls(spark, name).create(
            storage_root and get_database_folder(storage_root, name)
        )

    def create(self, location: str | None = None) -> "Database":
        """Create the database if it does not exist."""
        location_sql = f"LOCATION {_quote_literal(location)}" if location else ""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.name)} {location_sql}"
        )
        return self

    def read(self, table: str) -> DataFrame:
        """Read a table, raising an error if it does not exist."""
        self._find(table)
        return self.spark.table(self._qualified(table))

    def read_optional(self, table: str) -> DataFrame | None:
        """Read a table, or return None if it does not exist."""
        return self.spark.table(self._qualified(table)) if self._find(table) else None

    def bucketing(self, table: str) -> Bucketing | None:
        """Return the table's bucket spec from the catalog, or None if it is not bucketed."""
        self._find(table)
        description = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self._qualified(table)}"
        ).collect()
        details = {row.col_name: row.data_type for row in description}
        if "Num Buckets" not in details:
            return None
        return Bucketing(
            details["Bucket Columns"].strip("[`]"), int(details["Num Buckets"])
        )

    def overwrite(
        self, table: str, df: DataFrame, bucketing: Bucketing | None = None
    ) -> None:
        """Create or replace a table. `df` may be derived from the table itself.

        Data is staged in a new folder, so an interrupted write leaves the previous table intact.
        """
        load_id = uuid.uuid4().hex
        table_root = self._home(table)
        data_path = files.join_path(table_root, load_id)
        writer = df.write
        if bucketing:
            # Rebalance so each small bucket yields one file and large ones are split across tasks.
            with_bucket_id = df.withColumn("_bucket", bucketing.bucket())
            rebalanced = with_bucket_id.hint("rebalance", F.col("_bucket")).drop(
                "_bucket"
            )
            writer = rebalanced.write.bucketBy(bucketing.buckets, bucketing.column)
            writer = writer.sortBy(bucketing.column)
        staging = f"{table}_{load_id}" if self._find(table) else table
        writer.format("parquet").option("path", data_path).saveAsTable(
            self._qualified(staging)
        )
        layout = {
            "load": load_id,
            "columns": df.schema.toNullable().toDDL(),
            "bucketing": bucketing and asdict(bucketing),
        }
        layout_path = files.get_next_numbered_path(
            self.spark, files.join_path(table_root, _LAYOUTS), ".json"
        )
        files.create_json(self.spark, layout_path, layout)
        if staging != table:
            self._replace(table, staging, data_path)

    def _find(self, table: str) -> bool:
        """Return whether the table exists, re-registering it from saved metadata if needed."""
        if self.spark.catalog.tableExists(self._qualified(table)):
            return True
        table_root = self._home(table)
        if not (
            layout_files := files.list_names(
                self.spark, files.join_path(table_root, _LAYOUTS)
            )
        ):
            return False
        layout = files.read_json(
            self.spark, files.join_path(table_root, _LAYOUTS, layout_files[-1])
        )
        bucket_sql = (
            Bucketing(**layout["bucketing"]).clause() if layout["bucketing"] else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._qualified(table)} ({layout['columns']}) "
            f"USING parquet {bucket_sql} LOCATION {_quote_literal(files.join_path(table_root, layout['load']))}"
        )
        return True

    def _home(self, table: str) -> str:
        location = self.spark.catalog.getDatabase(
            _quote_identifier(self.name)
        ).locationUri
        return files.join_path(location, table)

    def _replace(self, table: str, staging: str, data_path: str) -> None:
        target = self._qualified(table)
        source = self._qualified(staging)
        old = self.read(table).schema.fields
        new = self.read(staging).schema.fields
        if new[: len(old)] != old or self.bucketing(staging) != self.bucketing(table):
            self.spark.sql(f"DROP TABLE {target}")
            self.spark.sql(f"ALTER TABLE {source} RENAME TO {target}")
            return
        # With a compatible layout, readers switch to the new data in a single catalog update.
        if added := new[len(old) :]:
            self.spark.sql(
                f"ALTER TABLE {target} ADD COLUMNS ({StructType(added).toDDL()})"
            )
        self.spark.sql(f"ALTER TABLE {target} SET LOCATION {_quote_literal(data_path)}")
        self.spark.sql(f"DROP TABLE {source}")

    def _qualified(self, table: str) -> str:
        return f"{_quote_identifier(self.name)}.{_quote_identifier(table)}"


def get_database_folder(storage_root: str, name: str) -> str:
    """Return the path of the database `name` under `storage_root`."""
    return files.join_path(storage_root, f"{name}.db")


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
