"""A set of declared tables under one location, registered in Spark's SQL catalog."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession

from starloom.schema import TableSpec, sql_string_literal, quoted
from starloom.storage import filesystem
from starloom.storage.table import Table


class Database:
    """Tables stored in subdirectories of `location` and registered as `<name>.<table>`.

    All state lives in these directories, so another process can access the data by calling `create`
    for the same location, with or without a persistent metastore. The default name is derived from
    the location.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        specs: Iterable[TableSpec],
        name: str | None = None,
    ) -> None:
        self.spark = spark
        self.location = filesystem.to_absolute_uri(spark, location)
        self.name = (
            name
            or f"starloom_{hashlib.sha256(self.location.encode()).hexdigest()[:12]}"
        )
        self._tables = {
            spec.name: Table(
                spark,
                f"{self.location}/{spec.name}",
                spec,
                sql_name=f"{quoted(self.name)}.{quoted(spec.name)}",
            )
            for spec in specs
        }

    def __getitem__(self, name: str) -> Table:
        if name not in self._tables:
            raise KeyError(f"No table {name!r}; there are {', '.join(self._tables)}")
        return self._tables[name]

    def __iter__(self) -> Iterator[Table]:
        return iter(self._tables.values())

    def create(self) -> Database:
        """Create any missing tables, preserving existing data.

        Raises:
            ValueError: If a table already has loads written with a different schema, or if its
                name is registered in the catalog with a different location.
        """
        self._refuse_foreign_names()
        for table in self:
            _record_schema(table)
        # DROP DATABASE deletes the database directory, so keep it separate from the table data.
        catalog_location = sql_string_literal(f"{self.location}/_catalog")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.name)} LOCATION {catalog_location}"
        )
        for table in self:
            filesystem.create_directory(self.spark, table.data_location)
            # Recursive lookup disables load partition discovery, so SQL sees only declared columns.
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table.sql_name} ({table.spec.ddl}) USING parquet "
                "OPTIONS (recursiveFileLookup 'true', __globPaths__ 'false') "
                f"LOCATION {sql_string_literal(table.data_location)}"
            )
        return self

    def drop(self) -> Database:
        """Drop the declared tables and their data, if they exist. Other tables are unaffected."""
        self._refuse_foreign_names()
        for table in self:
            self.spark.sql(f"DROP TABLE IF EXISTS {table.sql_name}")
            table.truncate()
        return self

    def reset(self) -> Database:
        """Drop the declared tables and recreate them empty."""
        return self.drop().create()

    def sql(self, query: str) -> DataFrame:
        """Run a SELECT in which unqualified table names resolve to this database's tables.

        The session's current database and temporary views are neither used to resolve these names
        nor modified. Unlike a direct directory scan, the query reads only committed loads.
        """
        tables = {f"table_{i}": table for i, table in enumerate(self)}
        referenced_tables = {
            key: table
            for key, table in tables.items()
            if table.spec.name.lower() in query.lower()
        }
        select_sql = query.strip().rstrip(";")
        if not referenced_tables:
            return self.spark.sql(select_sql)
        ctes = ", ".join(
            f"{quoted(table.spec.name)} AS (SELECT * FROM {{{key}}})"
            for key, table in referenced_tables.items()
        )
        statement = (
            f"WITH {ctes}\n({select_sql.replace('{', '{{').replace('}', '}}')}\n)"
        )
        return self.spark.sql(
            statement, **{key: table.read() for key, table in referenced_tables.items()}
        )

    def _refuse_foreign_names(self) -> None:
        if not self.spark.catalog.databaseExists(quoted(self.name)):
            return
        for table in self:
            if self.spark.catalog.tableExists(table.sql_name):
                metadata_json = self.spark.sql(
                    f"DESCRIBE EXTENDED {table.sql_name} AS JSON"
                ).first()[0]
                registered_location = filesystem.to_absolute_uri(
                    self.spark, json.loads(metadata_json)["location"]
                )
                if registered_location != table.data_location:
                    raise ValueError(
                        f"{table.sql_name} already stands for {registered_location}"
                    )


def _record_schema(table: Table) -> None:
    """Persist the table's schema, rejecting a schema change if the table already has loads.

    Parquet reads missing columns as null, which would otherwise mask a misconfigured location.
    """
    spark = table.spark
    schema_path = f"{table.location}/_columns"
    stored_ddl = (
        filesystem.read_text(spark, schema_path)
        if filesystem.exists(spark, schema_path)
        else None
    )
    if stored_ddl == table.spec.ddl:
        return
    if stored_ddl and table.loads():
        raise ValueError(
            f"{table.location} has the columns {stored_ddl}; reset it to change them"
        )
    filesystem.write_text(spark, schema_path, table.spec.ddl)
