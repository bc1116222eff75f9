"""The score table and its segment view in a relational database, over JDBC."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.functions.segment_rules import LABEL_SCHEMA, DEFAULT_RULES, RuleSet
from lapsewatch.schemas import (
    SCORES_SCHEMA,
    Schema,
    conform_to_schema,
    validate_identifier,
)
from lapsewatch.sources.folders import is_local_mode, unique_name
from lapsewatch.sources.warehouse import SCORE_TABLE

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.lapsewatch.database"
EMBEDDED_JDBC_URL = "jdbc:derby:memory:lapsewatch"
DATABASE_VIEW = "vw_customer_segments"
ROWS_PER_INSERT = 1000
DEFAULT_CONNECTIONS = 4

# Per-dialect connection properties that create a missing database and speed up batched inserts.
_CONNECTION_PROPERTIES = {
    "derby": {"create": "true"},
    "mariadb": {"createDatabaseIfNotExist": "true"},
    "mysql": {"createDatabaseIfNotExist": "true", "rewriteBatchedStatements": "true"},
}
_MYSQL_DIALECTS = ("mysql", "mariadb")
_COLUMNS_DDL = ", ".join(
    f"{name} {sql_type} NOT NULL"
    for name, sql_type in {**SCORES_SCHEMA, "rfm_segment": "varchar(3)"}.items()
)
_COLUMN_NAMES_SQL = ", ".join(SCORES_SCHEMA)
_DERBY_DEPENDENT_VIEWS_SQL = """
    SELECT t.tablename, v.viewdefinition FROM sys.sysviews v JOIN sys.systables t ON t.tableid = v.tableid
    WHERE v.tableid IN (
        SELECT dependentid FROM sys.sysdepends JOIN sys.systables p ON p.tableid = providerid WHERE p.tablename = '{}'
    )"""


@dataclass(frozen=True)
class ScoreDatabase:
    """A client for the dashboard database. The URL may contain credentials, so it is also omitted from the repr."""

    spark: SparkSession
    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = DEFAULT_CONNECTIONS
    table: str = SCORE_TABLE
    view: str = DATABASE_VIEW

    def __post_init__(self):
        validate_identifier(self.table, "table")
        validate_identifier(self.view, "view")

    @classmethod
    def from_settings(
        cls, spark: SparkSession, table: str = SCORE_TABLE
    ) -> "ScoreDatabase":
        """Read ``spark.lapsewatch.database.url``, ``.user``, ``.password`` and ``.connections``.

        Without a URL, a local session gets an in-memory database that only its own process sees.
        """
        url, user, password = (
            spark.conf.get(f"{SETTINGS_PREFIX}.{key}", None)
            for key in ("url", "user", "password")
        )
        if url is None and not is_local_mode(spark):
            raise ValueError(
                f"Set {SETTINGS_PREFIX}.url to a database that all executors can reach."
            )
        connections = int(
            spark.conf.get(f"{SETTINGS_PREFIX}.connections", str(DEFAULT_CONNECTIONS))
        )
        return cls(spark, url or EMBEDDED_JDBC_URL, user, password, connections, table)

    def replace_scores(self, scores: DataFrame) -> int:
        """Replace the score table and return the number of rows loaded.

        Executors write to a staging table that is then swapped in atomically, so the dashboard
        never sees a partial load and dependent views keep working.
        """
        with self._new_table() as staging_table, self._new_table() as dedup_table:
            writer = conform_to_schema(scores, SCORES_SCHEMA).write.options(
                batchsize=ROWS_PER_INSERT, numPartitions=self.connections
            )
            writer.jdbc(self.url, staging_table, "append", self._properties())
            with self._transaction() as statement:
                ((staged_count, distinct_count),) = _fetch_pairs(
                    statement,
                    f"SELECT count(*), count(DISTINCT customer_id) FROM {staging_table}",
                )
                if staged_count != distinct_count:
                    # Deduplicate: a task retried after committing has inserted its rows twice.
                    statement.executeUpdate(
                        f"INSERT INTO {dedup_table} SELECT DISTINCT {_COLUMN_NAMES_SQL} FROM {staging_table}"
                    )
                self._swap_in(
                    statement,
                    staging_table if staged_count == distinct_count else dedup_table,
                )
        log.info("Loaded %s rows into %s", distinct_count, self.table)
        return int(distinct_count)

    def publish_view(self, rules: RuleSet = DEFAULT_RULES) -> None:
        """Create or replace the segment view. It is not materialized and can be queried without Spark."""
        labels = ", ".join(
            f"{sql} AS {name}" for name, sql in rules.definitions(self._text).items()
        )
        definition = f"VIEW {self.view} AS SELECT {_COLUMN_NAMES_SQL}, {labels} FROM {self.table}"
        with self._transaction() as statement:
            if self._kind != "derby":
                statement.executeUpdate(f"CREATE OR REPLACE {definition}")
                return
            if _table_exists(statement, self.view):
                statement.executeUpdate(f"DROP VIEW {self.view}")
            statement.executeUpdate(f"CREATE {definition}")

    def scores(self) -> DataFrame:
        """Read the score table."""
        return self._read(self.table, SCORES_SCHEMA)

    def segments(self) -> DataFrame:
        """Read the segment view."""
        return self._read(self.view, {**SCORES_SCHEMA, **LABEL_SCHEMA})

    @property
    def _kind(self) -> str:
        return self.url.split(":")[1]

    def _read(self, name: str, schema: Schema) -> DataFrame:
        """Read a table or view in parallel, with one ``customer_id`` range per connection."""
        with self._transaction() as statement:
            (bounds,) = _fetch_pairs(
                statement,
                f"SELECT min(customer_id), max(customer_id) FROM {self.table}",
            )
        lower_bound, upper_bound = (int(bound or 0) for bound in bounds)
        df = self.spark.read.jdbc(
            self.url,
            name,
            "customer_id",
            lower_bound,
            upper_bound,
            self.connections,
            properties=self._properties(),
        )
        return conform_to_schema(df, schema)

    def _swap_in(self, statement, staging_table: str) -> None:
        """Swap in the staging table by renaming it. Unrecognized dialects fall back to DELETE and INSERT."""
        if not _table_exists(statement, self.table):
            statement.executeUpdate(
                f"CREATE TABLE {self.table} ({_COLUMNS_DDL}, PRIMARY KEY (customer_id))"
            )
        commands = [f"ALTER TABLE {staging_table} ADD PRIMARY KEY (customer_id)"]
        if self._kind in _MYSQL_DIALECTS:
            old_table = unique_name("retired")
            commands += [
                f"RENAME TABLE {self.table} TO {old_table}, {staging_table} TO {self.table}",
                f"DROP TABLE {old_table}",
            ]
        elif self._kind == "derby":
            # Derby binds views to the table rather than its name, so recreate them. Its DDL is transactional.
            views = dict(
                _fetch_pairs(
                    statement, _DERBY_DEPENDENT_VIEWS_SQL.format(self.table.upper())
                )
            )
            commands += [f'DROP VIEW "{name}"' for name in views]
            commands += [
                f"DROP TABLE {self.table}",
                f"RENAME TABLE {staging_table} TO {self.table}",
                *views.values(),
            ]
        else:
            commands = [
                f"DELETE FROM {self.table}",
                f"INSERT INTO {self.table} ({_COLUMN_NAMES_SQL}) SELECT {_COLUMN_NAMES_SQL} FROM {staging_table}",
            ]
        for command in commands:
            statement.executeUpdate(command)

    def _text(self, label: str) -> str:
        """Return a SQL string literal. Derby needs a cast, or it pads the literals in a CASE to equal length."""
        escaped = (
            label.replace("\\", "\\\\") if self._kind in _MYSQL_DIALECTS else label
        )
        literal = "'" + escaped.replace("'", "''") + "'"
        return (
            f"CAST({literal} AS VARCHAR({len(label.encode()) + 1}))"
            if self._kind == "derby"
            else literal
        )

    def _properties(self) -> dict[str, str]:
        credentials = {
            name: value
            for name, value in (("user", self.user), ("password", self.password))
            if value
        }
        return {**_CONNECTION_PROPERTIES.get(self._kind, {}), **credentials}

    @contextmanager
    def _new_table(self) -> Iterator[str]:
        """Create a uniquely named staging table, and drop it on exit unless it has been renamed."""
        name = unique_name("staged")
        with self._transaction() as statement:
            statement.executeUpdate(f"CREATE TABLE {name} ({_COLUMNS_DDL})")
        try:
            yield name
        finally:
            with self._transaction() as statement:
                if _table_exists(statement, name):
                    statement.executeUpdate(f"DROP TABLE {name}")

    @contextmanager
    def _transaction(self) -> Iterator:
        """Yield a JDBC statement scoped to one transaction. Spark's writer cannot execute arbitrary SQL."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._properties().items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def _fetch_pairs(statement, query: str) -> list[tuple[str | None, str | None]]:
    """Fetch all rows of a small two-column query as string pairs."""
    result_set = statement.executeQuery(query)
    rows = []
    while result_set.next():
        rows.append((result_set.getString(1), result_set.getString(2)))
    return rows


def _table_exists(statement, name: str) -> bool:
    connection = statement.getConnection()
    metadata = connection.getMetaData()
    if metadata.storesUpperCaseIdentifiers():
        name = name.upper()
    elif metadata.storesLowerCaseIdentifiers():
        name = name.lower()
    return metadata.getTables(
        connection.getCatalog(), connection.getSchema(), name, None
    ).next()
