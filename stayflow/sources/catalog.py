"""Register stored tables and views in the Spark catalog."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

# Marks views created by this module. Views without this property are never replaced.
_MANAGED_VIEW_PROPERTY = "stayflow.view"


def register_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str,
    comment: str,
    properties: Mapping[str, str],
) -> None:
    """Create the external table with the schema-qualified ``name``, or update its location.

    The table is external, so relocating or recreating it does not modify any data files.
    """
    table = _quote_qualified_name(name)
    if _prepare_catalog_entry(spark, name, "EXTERNAL"):
        if spark.table(name).schema.simpleString() == schema.simpleString():
            spark.sql(f"ALTER TABLE {table} SET LOCATION {_quote_literal(location)}")
        else:
            spark.sql(f"DROP TABLE {table}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({schema.toNullable().toDDL()})"
        f" USING parquet LOCATION {_quote_literal(location)}"
    )
    spark.sql(f"COMMENT ON TABLE {table} IS {_quote_literal(comment)}")
    if properties:
        properties_sql = ", ".join(
            f"{_quote_literal(key)} = {_quote_literal(value)}"
            for key, value in properties.items()
        )
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({properties_sql})")
    spark.catalog.refreshTable(name)


def register_folders(
    spark: SparkSession,
    name: str,
    schema: StructType,
    locations: Sequence[str],
    comment: str,
) -> None:
    """Register a view over the union of zero or more Parquet directories."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {_quote_identifier(field.name)}"
        for field in schema
    )
    select_list = ", ".join(map(_quote_identifier, schema.names))
    queries = [f"SELECT {', '.join(null_exprs)} WHERE false"]
    queries += [
        f"SELECT {select_list} FROM parquet.{_quote_identifier(location)}"
        for location in locations
    ]
    _register_view(spark, name, comment, " UNION ALL ".join(queries))


def register_upsert_view(
    spark: SparkSession, name: str, base_table: str, changes_table: str, key: str
) -> None:
    """Register a view applying each key's latest row in ``changes_table`` to ``base_table``."""
    comment = f"{base_table} with {changes_table} applied"
    key = _quote_identifier(key)
    base_table = _quote_qualified_name(base_table)
    changes_table = _quote_qualified_name(changes_table)
    query = f"""
        SELECT * FROM {base_table} base
        ANTI JOIN (SELECT DISTINCT {key} FROM {changes_table}) changed ON base.{key} = changed.{key}
        UNION ALL
        SELECT * EXCEPT (_patch, _removed, _latest)
        FROM (SELECT *, max(_patch) OVER (PARTITION BY {key}) AS _latest FROM {changes_table})
        WHERE _patch = _latest AND NOT _removed
    """
    _register_view(spark, name, comment, query)


def _register_view(spark: SparkSession, name: str, comment: str, query: str) -> None:
    _prepare_catalog_entry(spark, name, "VIEW")
    spark.sql(
        f"CREATE OR REPLACE VIEW {_quote_qualified_name(name)} COMMENT {_quote_literal(comment)}"
        f" TBLPROPERTIES ({_quote_literal(_MANAGED_VIEW_PROPERTY)} = 'true') AS {query}"
    )


def _prepare_catalog_entry(spark: SparkSession, name: str, table_type: str) -> bool:
    """Ensure the schema exists, drop an entry of another type, and return whether one remains."""
    quoted_name = _quote_qualified_name(name)
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {_quote_qualified_name(name.rpartition('.')[0])}"
    )
    if not spark.catalog.tableExists(name):
        return False
    existing_type = spark.catalog.getTable(name).tableType
    if existing_type != "EXTERNAL":
        if _MANAGED_VIEW_PROPERTY not in dict(
            spark.sql(f"SHOW TBLPROPERTIES {quoted_name}").collect()
        ):
            raise ValueError(
                f"{name} is already in the catalog and is not an external table"
            )
    if existing_type != table_type:
        spark.sql(
            f"DROP {'VIEW' if existing_type == 'VIEW' else 'TABLE'} {quoted_name}"
        )
    return existing_type == table_type


def _quote_qualified_name(name: str) -> str:
    return ".".join(map(_quote_identifier, name.split(".")))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
