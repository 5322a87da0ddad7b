"""Base tables and marts in a relational database over JDBC.

Writes create the table with its key and length limits first (one DDL
statement from the Spark driver), then append rows in parallel batches, with
the number of concurrent connections bounded by ``write_partitions``.
Reads are split into ``read_partitions`` ranges of the 32-hex-digit key, so
each task reads one slice of the table with an indexed predicate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsmart import schemas

# Column types of the base tables: text of at most 500 characters, key first.
NEWS_DDL = (
    "news_hash VARCHAR(500) NOT NULL PRIMARY KEY, title VARCHAR(500) NOT NULL, url VARCHAR(500) NOT NULL, "
    "published_datetime TIMESTAMP, canonical_category VARCHAR(500) NOT NULL"
)
UNCATEGORIZED_NEWS_DDL = (
    "news_hash VARCHAR(500) NOT NULL PRIMARY KEY, title VARCHAR(500) NOT NULL, url VARCHAR(500) NOT NULL, "
    "published_datetime TIMESTAMP, categories VARCHAR(500) NOT NULL"
)
CATEGORY_MAPPING_DDL = (
    "raw_category_hash VARCHAR(500) NOT NULL PRIMARY KEY, raw_category VARCHAR(500) NOT NULL, "
    "canonical_category VARCHAR(500) NOT NULL"
)

HEX_DIGITS = "0123456789abcdef"


def execute_ddl(spark: SparkSession, url: str, statement: str, properties: dict[str, str] | None = None) -> None:
    """Run one DDL statement on the database from the Spark driver."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        try:
            stmt.execute(statement)
        finally:
            stmt.close()
    finally:
        conn.close()


def create_table(spark: SparkSession, url: str, table: str, columns_ddl: str, properties: dict[str, str] | None = None) -> None:
    execute_ddl(spark, url, f"CREATE TABLE {table} ({columns_ddl})", properties)


def append(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
           write_partitions: int = 8, batch_size: int = 10_000) -> None:
    """Append rows in ``write_partitions`` parallel connections, ``batch_size`` rows per round trip."""
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("numPartitions", str(write_partitions))
        .option("batchsize", str(batch_size))
        .options(**(properties or {}))
        .mode("append")
        .save()
    )


def key_range_predicates(key: str, parts: int) -> list[str]:
    """WHERE clauses covering a lower-case hex key in ``parts`` contiguous ranges."""
    parts = max(1, min(parts, 256))
    width = 2 if parts > 16 else 1
    space = 16**width
    cuts = [round(i * space / parts) for i in range(parts + 1)]

    def prefix(n: int) -> str:
        return format(n, f"0{width}x")

    clauses = []
    for lo, hi in zip(cuts, cuts[1:]):
        lower = f"{key} >= '{prefix(lo)}'" if lo > 0 else None
        upper = f"{key} < '{prefix(hi)}'" if hi < space else None
        clauses.append(" AND ".join(c for c in (lower, upper) if c) or "1 = 1")
    return clauses


def read(spark: SparkSession, url: str, table: str, key: str = "news_hash", read_partitions: int = 16,
         properties: dict[str, str] | None = None) -> DataFrame:
    """Read a whole table, one key range per task."""
    props = dict(properties or {})
    return spark.read.jdbc(url, table, predicates=key_range_predicates(key, read_partitions), properties=props)


def write_news(spark: SparkSession, news: DataFrame, url: str, table: str = "news", properties: dict[str, str] | None = None,
               write_partitions: int = 8) -> None:
    """Create the news table with its key and limits, then load the rows."""
    create_table(spark, url, table, NEWS_DDL, properties)
    append(schemas.conform(news, schemas.NEWS), url, table, properties, write_partitions)
