"""SQL database sources and targets, accessed through Spark's JDBC connector."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storeferry.functions.ids import IdRange
from storeferry.schemas import (
    LONG,
    TIMESTAMP_NTZ,
    TOTAL,
    conform_to_schema,
    make_schema,
)
from storeferry.session import create_small_df
from storeferry.sources.csv_files import write_quoted_csv
from storeferry.sources.files import StagingFolder, Folder, Snapshot
from storeferry.sources.tables import RUN_NO, StagedLoad, TableSpec, TableState, Target

log = logging.getLogger(__name__)

_FETCH_SIZE = 10_000
_STAGING_ATTEMPTS = 3

# The null marker and bulk load statement for each database dialect.
_BULK_LOADERS = {
    "derby": (
        "",
        "CALL SYSCS_UTIL.SYSCS_IMPORT_TABLE(NULL, UPPER('{table}'), '{file}',"
        " ',', '\"', 'UTF-8', 0)",
    ),
    "mysql": (
        "NULL",
        "LOAD DATA INFILE '{file}' INTO TABLE {table} CHARACTER SET utf8mb4"
        " FIELDS TERMINATED BY ',' OPTIONALLY ENCLOSED BY '\"' ESCAPED BY ''",
    ),
}


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``options``, such as user and password, are passed to the connector.

    ``connections`` limits concurrent read or write tasks, and ``batch_size`` limits the rows per
    insert. If ``bulk_folder`` is set, loads use the database's native bulk loader instead of
    inserts. That folder must be mounted at the same path on the executors and the database.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 1000
    bulk_folder: str | None = None

    def __post_init__(self) -> None:
        if self.bulk_folder and self._kind not in _BULK_LOADERS:
            raise ValueError(
                f"bulk loads need one of these databases: {', '.join(_BULK_LOADERS)}"
            )

    @property
    def _kind(self) -> str:
        return self.url.split(":")[1]

    def first_row(self, query: str) -> Row | None:
        """Run a query in the database and return its first row, if any."""
        return self._reader(query).load().first()

    def column_names(self, query: str) -> list[str]:
        return self._reader(query).load().columns

    def id_range(self, query: str, column: str) -> IdRange:
        bounds_query = f"SELECT MIN({column}) AS low_id, MAX({column}) AS high_id FROM ({query}) ids"
        return IdRange(
            *self.scan(bounds_query, make_schema(low=LONG, high=LONG)).first()
        )

    def scan(
        self,
        query: str,
        schema: StructType,
        split_by: str | None = None,
        bounds: IdRange | None = None,
    ) -> DataFrame:
        """Read all rows of a query, mapping its columns to ``schema`` by position.

        ``split_by`` is an integer result column that partitions the read into one range per
        connection. Its min and max are queried unless ``bounds`` is given. The bounds only set the
        partition stride: rows outside them, and rows where the column is null, are still read.
        """
        reader = self._reader(query)
        # Read NTZ timestamps as strings so that Spark does not shift them by the JVM's UTC offset.
        # Set the type of totals too, as a database may declare a sum no wider than its inputs.
        type_overrides = {TIMESTAMP_NTZ: "string", TOTAL: TOTAL.simpleString()}
        if any(column.dataType in type_overrides for column in schema):
            columns = zip(
                self.column_names(query), (column.dataType for column in schema)
            )
            custom_fields = [
                f"`{name}` {type_overrides[dtype]}"
                for name, dtype in columns
                if dtype in type_overrides
            ]
            reader = reader.option("customSchema", ", ".join(custom_fields))
        if (
            split_by
            and not (id_range := bounds or self.id_range(query, split_by)).is_empty
        ):
            reader = reader.options(
                partitionColumn=split_by,
                lowerBound=id_range.low,
                upperBound=id_range.high,
                numPartitions=self.connections,
            )
        return conform_to_schema(reader.load().toDF(*schema.names), schema)

    def insert(self, df: DataFrame, table: str) -> None:
        """Insert rows in batches, creating the table if needed. Each task commits independently."""
        # JDBC stores instants as local time in the JVM's time zone, so interpret NTZ values in it.
        time_zone = self.spark._jvm.java.util.TimeZone.getDefault().getID()
        ntz_cols = [
            column.name for column in df.schema if column.dataType == TIMESTAMP_NTZ
        ]
        instants = {
            name: F.expr(f"timestamp(string(`{name}`) || ' {time_zone}')")
            for name in ntz_cols
        }
        # Spark quotes the column names it creates; uppercase them so unquoted identifiers match.
        (
            df.withColumns(instants)
            .toDF(*(name.upper() for name in df.columns))
            .write.format("jdbc")
            .options(**self.options)
            .options(url=self.url, dbtable=table)
            .options(batchsize=self.batch_size, numPartitions=self.connections)
            .save(mode="append")
        )

    def bulk_load(self, df: DataFrame, table: str) -> StagingFolder:
        """Bulk load ``df`` into an existing table through CSV files, committing after each file.

        Returns the staging folder, which the caller must clean up.
        """
        null_value, statement = _BULK_LOADERS[self._kind]
        staging_folder = StagingFolder(
            Folder(self.spark, f"file://{self.bulk_folder}"), table
        )
        write_quoted_csv(df, staging_folder.path, null_value)
        for name in staging_folder.names():
            if name.startswith("part-"):
                file_path = (
                    f"{staging_folder.path.removeprefix('file://')}/{name}".replace(
                        "'", "''"
                    )
                )
                self.execute(statement.format(table=table, file=file_path))
        return staging_folder

    def execute(self, *statements: str) -> None:
        """Run statements in a single transaction."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def has_table(self, table: str) -> bool:
        """Check the catalog for ``table``, so a connection failure never looks like its absence."""
        with self._connection() as connection:
            metadata = connection.getMetaData()
            table_pattern = (
                table.upper() if metadata.storesUpperCaseIdentifiers() else table
            )
            result_set = metadata.getTables(
                connection.getCatalog(), connection.getSchema(), table_pattern, None
            )
            # getTables treats the name as a LIKE pattern, where an underscore is a wildcard.
            while result_set.next():
                if result_set.getString("TABLE_NAME").lower() == table.lower():
                    return True
            return False

    def _reader(self, query: str) -> DataFrameReader:
        return (
            self.spark.read.format("jdbc")
            .options(fetchsize=_FETCH_SIZE)
            .options(**self.options)
            .options(url=self.url, dbtable=f"({query}) scanned")
        )

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        """Open a connection with the same factory and options as Spark's JDBC connector."""
        jvm = self.spark._jvm
        settings = jvm.PythonUtils.toScalaMap(
            {**self.options, "url": self.url, "dbtable": "-"}
        )
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            settings
        )
        dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        connection = dialect.createConnectionFactory(options).apply(-1)
        try:
            yield connection
        finally:
            connection.close()


class DatabaseTable(Target):
    """A target table in a database, with columns mapped by position.

    If ``keeps_runs`` is set, an extra last column records the run that appended each row.
    """

    def __init__(self, database: Database, spec: TableSpec, keeps_runs: bool = False):
        self.database = database
        self.spec = spec
        self.keeps_runs = keeps_runs
        self._stored_schema = spec.schema_with_runs if keeps_runs else spec.schema

    def last_run(self) -> int:
        if not (self.keeps_runs and self.database.has_table(self.spec.name)):
            return 0
        query = f"SELECT MAX({RUN_NO}) AS last_run FROM {self.spec.name}"
        return self.database.first_row(query)[0] or 0

    def read_with_runs(self) -> DataFrame:
        """Read the table with run numbers, which are null unless ``keeps_runs`` is set."""
        df = self._scan()
        return df if self.keeps_runs else df.withColumn(RUN_NO, F.lit(None).cast("int"))

    def state(self) -> TableState:
        """Query each tracked column's maximum, which an index can serve. Rows are not counted."""
        if not self.database.has_table(self.spec.name):
            return TableState()
        column_mapping = self._stored_names()
        max_values = {}
        for column in self.spec.tracked:
            query = (
                f"SELECT MAX({column_mapping[column]}) AS largest FROM {self.spec.name}"
            )
            result_schema = StructType([self.spec.schema[column]])
            max_values[column] = self.database.scan(query, result_schema).first()[0]
        return TableState(None, max_values)

    def stage(self, df: DataFrame, run_no: int) -> StagedLoad:
        return self._stage(df.withColumn(RUN_NO, F.lit(run_no)))

    def rewrite(self, df: DataFrame) -> None:
        delete_sql = f"DELETE FROM {self.spec.name}"
        staged = self._stage(df, delete_sql)
        staged.publish()
        if not staged.count and self.database.has_table(self.spec.name):
            self.database.execute(delete_sql)

    def _stage(self, df: DataFrame, *pre_publish_sql: str) -> StagedLoad:
        """Load a staging table to publish atomically, since tasks and files commit separately."""
        with Snapshot(conform_to_schema(df, self._stored_schema), "delta") as delta:
            if not delta.count:
                return StagedLoad()
            staging_table, cleanup = self._fill_stage(delta.rows, delta.count)

        def publish() -> None:
            self._create_if_missing()
            insert_sql = f"INSERT INTO {self.spec.name} SELECT * FROM {staging_table}"
            self.database.execute(*pre_publish_sql, insert_sql)
            cleanup()

        return StagedLoad(delta.count, publish, cleanup)

    def _fill_stage(
        self, df: DataFrame, expected_count: int
    ) -> tuple[str, Callable[[], None]]:
        # If an executor is lost just after a task commits, the task retry inserts duplicates.
        for _ in range(_STAGING_ATTEMPTS):
            staging_table = f"stage_{uuid.uuid4().hex[:20]}"
            cleanup_stack = ExitStack()
            cleanup_stack.callback(self._drop, staging_table)
            log.info(
                "staging %d rows for %s in %s",
                expected_count,
                self.spec.name,
                staging_table,
            )
            if self.database.bulk_folder:
                self.database.insert(self._no_rows(), staging_table)
                cleanup_stack.callback(
                    self.database.bulk_load(df, staging_table).discard
                )
            else:
                self.database.insert(df, staging_table)
            if (
                self.database.first_row(
                    f"SELECT COUNT(*) AS staged FROM {staging_table}"
                )[0]
                == expected_count
            ):
                return staging_table, cleanup_stack.close
            cleanup_stack.close()
        raise RuntimeError(
            f"could not stage exactly {expected_count} rows for {self.spec.name}"
        )

    def _create_if_missing(self) -> None:
        if not self.database.has_table(name := self.spec.name):
            self.database.insert(self._no_rows(), name)
            index_cols = [*self.spec.tracked, *[RUN_NO] * self.keeps_runs]
            self.database.execute(
                *(f"CREATE INDEX {name}_{c} ON {name} ({c})" for c in index_cols)
            )

    def _drop(self, staging_table: str) -> None:
        try:
            self.database.execute(f"DROP TABLE {staging_table}")
        except Py4JJavaError as error:
            # The load's outcome is already final, so a cleanup error must not mark it as failed.
            log.warning("could not drop the staging table %s: %s", staging_table, error)

    def _scan(self) -> DataFrame:
        if not self.database.has_table(self.spec.name):
            return self._no_rows()
        column_mapping = self._stored_names()
        id_cols = (
            column_mapping[c]
            for c in self.spec.tracked
            if self.spec.schema[c].dataType == LONG
        )
        query = f"SELECT * FROM {self.spec.name}"
        return self.database.scan(
            query, self._stored_schema, split_by=next(id_cols, None)
        )

    def _stored_names(self) -> dict[str, str]:
        """Map schema column names to database names, which may differ in a pre-existing table."""
        db_columns = self.database.column_names(f"SELECT * FROM {self.spec.name}")
        if len(db_columns) != len(self._stored_schema):
            raise ValueError(
                f"{self.spec.name} must have the columns {self._stored_schema.names}"
            )
        return dict(zip(self._stored_schema.names, db_columns))

    def _no_rows(self) -> DataFrame:
        return create_small_df(self.database.spark, [], self._stored_schema)
