"""JDBC access to tables in an external relational database. PostgreSQL and Derby are supported."""

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import (
    AbstractContextManager,
    closing,
    contextmanager,
    nullcontext,
    suppress,
)
from dataclasses import dataclass, field
from decimal import Decimal
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimgraph.functions.months import is_valid_month
from claimgraph.schema import CLAIMS_SCHEMA, KEY_COLUMNS, MAX_TEXT_LENGTH, MONTH
from claimgraph.session import is_local

INSERT_BATCH_ROWS = 10_000

_SETTING_PREFIX = "spark.claimgraph.jdbc."


class _Dialect(NamedTuple):
    text_type: str
    analyze: str
    disk_bytes: str


_POSTGRESQL_DIALECT = _Dialect(
    f"VARCHAR({MAX_TEXT_LENGTH})",
    "ANALYZE {name}",
    "SELECT pg_total_relation_size('{name}')",
)
# Derby measures string length in UTF-16 code units, and one character can take two.
_DERBY_DIALECT = _Dialect(
    f"VARCHAR({2 * MAX_TEXT_LENGTH})",
    "CALL SYSCS_UTIL.SYSCS_UPDATE_STATISTICS(CURRENT SCHEMA, UPPER('{name}'), NULL)",
    "SELECT SUM((NUMALLOCATEDPAGES + NUMFREEPAGES) * PAGESIZE) "
    "FROM TABLE(SYSCS_DIAG.SPACE_TABLE(UPPER('{name}'))) parts",
)


@dataclass(frozen=True)
class Connection:
    """JDBC connection settings: URL, properties such as credentials, and maximum concurrent sessions."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_sessions: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Connection | None":
        """Build a connection from ``spark.claimgraph.jdbc.url``, if set. Other keys with that prefix are properties."""
        settings = {
            key.removeprefix(_SETTING_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(_SETTING_PREFIX)
        }
        return cls(settings.pop("url"), settings) if "url" in settings else None


class DatabaseTable:
    """A typed database table, with the claims schema by default. Executors read and write its rows directly.

    ``columns`` is a Spark DDL string, and each column in ``indexed_columns`` gets a lookup index.
    """

    def __init__(
        self,
        spark: SparkSession,
        connection: Connection,
        name: str,
        columns: str = CLAIMS_SCHEMA,
        indexed_columns: Sequence[str] = KEY_COLUMNS,
    ):
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
            raise ValueError(f"not a usable table name: {name!r}")
        self.spark = spark
        self.connection = connection
        self.name = name
        self._dialect = (
            _DERBY_DIALECT
            if connection.url.startswith("jdbc:derby:")
            else _POSTGRESQL_DIALECT
        )
        self._types = dict(definition.split() for definition in columns.split(", "))
        self._indexes = {f"{name}_by_{column}": column for column in indexed_columns}

    def create_if_absent(self) -> None:
        if self.name.lower() not in self._catalog_names(
            "TABLE_NAME", "getTables", None
        ):
            definitions = ", ".join(
                f"{column} {self._declared(column)}" for column in self._types
            )
            self._execute(f"CREATE TABLE {self.name} ({definitions})")

    def empty(self) -> None:
        """Truncate the table and drop its lookup indexes, which are cheaper to rebuild than to maintain during a load."""
        self._execute(
            f"TRUNCATE TABLE {self.name}",
            *(f"DROP INDEX {index}" for index in self.lookup_indexes()),
        )

    def create_indexes(self) -> None:
        self._execute(
            *(
                f"CREATE INDEX {index} ON {self.name} ({key})"
                for index, key in self._indexes.items()
            )
        )

    def lookup_indexes(self) -> list[str]:
        """Return the names of the lookup indexes that currently exist."""
        existing = self._catalog_names("INDEX_NAME", "getIndexInfo", False, True)
        return [index for index in self._indexes if index.lower() in existing]

    def insert(self, df: DataFrame) -> None:
        """Append rows in JDBC batches of ``INSERT_BATCH_ROWS``, with one transaction per task."""
        if self._dialect is _DERBY_DIALECT:
            self._insert_into_derby(df.select(*self._types))
        else:
            self._append(df.select(*self._types), self.name)

    def count(self) -> int:
        return int(self._number(f"SELECT COUNT(*) FROM {self.name}"))

    def total(self, column: str) -> Decimal:
        """Return the exact sum of a decimal column."""
        return self._number(
            f"SELECT SUM(CAST({column} AS DECIMAL(28, 2))) FROM {self.name}"
        )

    def disk_bytes(self) -> int:
        """Return the size in bytes of the table and its indexes, as reported by the database."""
        return int(self._number(self._dialect.disk_bytes.format(name=self.name)))

    def analyze(self) -> int:
        """Refresh the table statistics and return ``disk_bytes``."""
        self._execute(self._dialect.analyze.format(name=self.name))
        return self.disk_bytes()

    def read(self) -> DataFrame:
        """Read all claims, partitioned by month range using the index. Other string comparisons run in Spark."""
        months = self._query(
            f"(SELECT DISTINCT {MONTH} FROM {self.name}) listed"
        ).where(is_valid_month())
        months = sorted(month for (month,) in months.collect())
        bounds = months[:: len(months) // self.connection.max_sessions + 1][1:]
        # Each range excludes all earlier ones, so every row is read exactly once regardless of database collation.
        lower_bounds = [
            f"{MONTH} IS NOT NULL",
            *(f"{MONTH} >= '{bound}'" for bound in bounds),
        ]
        ranges = [
            " AND ".join([*lower_bounds[: i + 1], f"{MONTH} < '{bound}'"])
            for i, bound in enumerate(bounds)
        ]
        return self._query(
            self.name, [f"{MONTH} IS NULL", *ranges, " AND ".join(lower_bounds)]
        )

    def _declared(self, column: str) -> str:
        sql_type = self._types[column]
        return {"string": self._dialect.text_type, "double": "DOUBLE PRECISION"}.get(
            sql_type, sql_type
        )

    def _query(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        properties = {
            "fetchsize": str(INSERT_BATCH_ROWS),
            "pushDownPredicate": "false",
            **self.connection.properties,
        }
        df = self.spark.read.jdbc(
            self.connection.url, table, predicates=predicates, properties=properties
        )
        return df.toDF(*(column.lower() for column in df.columns)).coalesce(
            self.connection.max_sessions
        )

    def _insert_into_derby(self, df: DataFrame) -> None:
        """Insert rows, working around two Derby limitations.

        Derby does not support NaN or infinity, so these payments, which have no valid amount anyway, are stored as
        null. It also rejects null strings as Spark binds them, so those rows go through a Spark-created staging table.
        """
        double_cols, string_cols = (
            [name for name, dtype in self._types.items() if dtype == kind]
            for kind in ("double", "string")
        )
        df = df.withColumns(
            {
                name: F.when(F.abs(name) < float("inf"), F.col(name))
                for name in double_cols
            }
        )
        staging_table = f"{self.name}_{uuid.uuid4().hex}"
        has_null = " OR ".join(f"{column} IS NULL" for column in string_cols)
        self._append(df.where(f"NOT ({has_null})"), self.name)
        self._append(df.where(has_null), staging_table)
        casts = ", ".join(
            f'CAST("{column}" AS {self._declared(column)})' for column in self._types
        )
        self._execute(
            f"INSERT INTO {self.name} SELECT {casts} FROM {staging_table}",
            f"DROP TABLE {staging_table}",
        )

    def _append(self, df: DataFrame, table: str) -> None:
        options = {
            "batchsize": str(INSERT_BATCH_ROWS),
            "numPartitions": str(self.connection.max_sessions),
        }
        df.write.jdbc(
            self.connection.url,
            table,
            "append",
            {**options, **self.connection.properties},
        )

    def _number(self, query: str) -> Decimal:
        with _open_jdbc_connection(self.spark, self.connection) as conn, closing(
            conn.createStatement()
        ) as stmt:
            result_set = stmt.executeQuery(query)
            result_set.next()
            return Decimal(result_set.getString(1) or 0)

    def _execute(self, *statements: str) -> None:
        with _open_jdbc_connection(self.spark, self.connection) as conn, closing(
            conn.createStatement()
        ) as stmt:
            for sql in statements:
                stmt.execute(sql)

    def _catalog_names(self, column: str, method_name: str, *args: object) -> set[str]:
        """Call a JDBC metadata method for this table and return the lowercased values of one result column."""
        with _open_jdbc_connection(self.spark, self.connection) as conn:
            metadata = conn.getMetaData()
            stored_name = (
                self.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else self.name.lower()
            )
            result_set = getattr(metadata, method_name)(
                None, conn.getSchema(), stored_name, *args
            )
            names = set()
            while result_set.next():
                names.add((result_set.getString(column) or "").lower())
            return names


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Connection]:
    """Create a temporary in-memory Derby database on the driver, for testing a load without a database server."""
    if not is_local(spark):
        raise RuntimeError(
            f"executors cannot see an embedded database: set {_SETTING_PREFIX}url"
        )
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:claimgraph_{uuid.uuid4().hex}"
    with _open_jdbc_connection(spark, Connection(f"{url};create=true")):
        pass
    try:
        yield Connection(url)
    finally:
        # Derby signals a successful database drop by raising an exception.
        with suppress(Py4JJavaError):
            _open_jdbc_connection(spark, Connection(f"{url};drop=true"))


def open_database(spark: SparkSession) -> AbstractContextManager[Connection]:
    """Return a context manager for the configured database, falling back to a temporary embedded one."""
    connection = Connection.from_session(spark)
    return nullcontext(connection) if connection else embedded_database(spark)


def _open_jdbc_connection(
    spark: SparkSession, connection: Connection
) -> AbstractContextManager[JavaObject]:
    """Connect through Spark's connection factory, which also finds JDBC drivers from ``--jars`` or ``--packages``."""
    sql = spark._jvm.org.apache.spark.sql
    properties = spark._jvm.PythonUtils.toScalaMap(dict(connection.properties))
    options = sql.execution.datasources.jdbc.JDBCOptions(
        connection.url, "unused", properties
    )
    return closing(
        sql.jdbc.JdbcDialects.get(connection.url)
        .createConnectionFactory(options)
        .apply(-1)
    )
