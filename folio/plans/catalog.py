"""Layer namespaces and table publishing.

Three databases hold the warehouse layers. Tables are Parquet tables stored
under their database's location; a refresh writes a table's new contents
beside the old ones, then points the table in the session catalog at them and
re-applies its comment and properties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folio.functions.text import quote_ident

# Database name and comment of each layer.
LAYERS = {
    "raw": ("investment_portfolio_raw", "Raw layer: delivered feeds, typed and audited"),
    "curated": ("investment_portfolio_curated", "Curated layer: cleaned, deduplicated and versioned data"),
    "refined": ("investment_portfolio_refined", "Refined layer: holdings, valuations, returns and reports"),
}


def _sql_str(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_layers(spark: SparkSession) -> None:
    """Create the raw, curated and refined namespaces if absent."""
    for db, comment in LAYERS.values():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_ident(db)} COMMENT {_sql_str(comment)}")


def qualified(layer: str, name: str) -> str:
    return f"{quote_ident(LAYERS[layer][0])}.{quote_ident(name)}"


def table_location(spark: SparkSession, layer: str, name: str) -> str:
    ensure_layers(spark)
    db_loc = spark.catalog.getDatabase(LAYERS[layer][0]).locationUri.rstrip("/")
    return f"{db_loc}/{name}"


def current_location(spark: SparkSession, layer: str, name: str) -> str | None:
    """Where the files of a registered table lie; None where there is no such table."""
    fqn = qualified(layer, name)
    if not spark.catalog.tableExists(fqn):
        return None
    return spark.sql(f"DESCRIBE TABLE EXTENDED {fqn}").where("col_name = 'Location'").first()["data_type"].rstrip("/")


def set_properties(spark: SparkSession, layer: str, name: str, properties: dict[str, str]) -> None:
    pairs = ", ".join(f"{_sql_str(k)} = {_sql_str(v)}" for k, v in properties.items())
    spark.sql(f"ALTER TABLE {qualified(layer, name)} SET TBLPROPERTIES ({pairs})")


def publish(df: DataFrame, layer: str, name: str, comment: str | None = None, properties: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` as table ``name`` of ``layer``, replacing its contents.

    A table has two folders. The new contents go to the one not in use, and
    the table is switched to it once they are complete, so a failed write
    leaves the old table as it was, and a job may read the table it replaces.

    Returns the table as stored, so callers read back what was committed
    rather than recomputing the plan.
    """
    spark = df.sparkSession
    location = table_location(spark, layer, name)
    used = current_location(spark, layer, name) or ""
    target = f"{location}/{'b' if used.endswith(f'/{name}/a') else 'a'}"
    df.write.mode("overwrite").parquet(target)
    return register(spark, layer, name, target, comment, properties)


def register(spark: SparkSession, layer: str, name: str, path: str, comment: str | None = None, properties: dict[str, str] | None = None, columns: str = "") -> DataFrame:
    """Point catalog table ``name`` of ``layer`` at the Parquet files at ``path``.

    ``columns`` declares the columns where no file may be there yet.
    """
    ensure_layers(spark)
    fqn = qualified(layer, name)
    spark.sql(f"DROP TABLE IF EXISTS {fqn}")
    spark.sql(f"CREATE TABLE {fqn} {f'({columns})' if columns else ''} USING parquet LOCATION {_sql_str(path)}")
    if properties := (properties or {}) | ({"comment": comment} if comment else {}):
        set_properties(spark, layer, name, properties)
    return spark.table(fqn)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result once to a fresh location under the warehouse and read it back.

    Used by jobs that read the same upstream result in several branches of
    their plan: the lineage is cut at a stored copy (on the warehouse's
    shared file system) instead of re-deriving it per branch, and no table
    owned by another job is touched.
    """
    import uuid

    spark = df.sparkSession
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    path = f"{base}/_work/{uuid.uuid4().hex}/{name}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def release(spark: SparkSession, stored: DataFrame) -> None:
    """Remove a copy written by :func:`materialize` in this run, once nothing reads it any more."""
    jvm = spark.sparkContext._jvm
    for f in stored.inputFiles()[:1]:
        folder = jvm.org.apache.hadoop.fs.Path(f).getParent()
        if "/_work/" not in folder.toString():
            raise ValueError("only copies made by materialize can be released")
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder.getParent(), True)
