"""Control totals and metadata for a target's seven tables after a refresh."""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, lit

from stayflow.functions.exact import MONEY_TOTAL_TYPE, money_sum
from stayflow.plans.tables import TABLES, LayerTable
from stayflow.sources.target import Target

# Output column -> table property.
_PROPERTY_COLUMNS = {
    "quality": "quality",
    "layer": "layer",
    "team": "team",
    "project": "project",
    "source": "source",
    "dq_rule_1": "dq_rule_1",
    "join_note": "join",
    "grain": "grain",
    "model_version": "model_version",
    "model_type": "model_type",
}


def control_totals(target: Target) -> DataFrame:
    """Compute each table's row count, distinct id count and monetary total from the stored files."""
    totals = (_totals(table, target.read(table.name)) for table in TABLES.values())
    return reduce(DataFrame.union, totals)


def table_metadata(target: Target) -> DataFrame:
    """Read each table's comment and properties from the target."""
    rows = []
    for name in TABLES:
        metadata = target.describe(name)
        properties = {
            column: metadata.properties.get(key)
            for column, key in _PROPERTY_COLUMNS.items()
        }
        summary = {
            "column_count": len(metadata.columns),
            "table_comment": metadata.comment,
        }
        rows.append({"table_name": name, **summary, **properties})
    schema = pa.schema(
        (name, "int32" if name == "column_count" else "string") for name in rows[0]
    )
    return target.spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def _totals(table: LayerTable, df: DataFrame) -> DataFrame:
    money_total = (
        money_sum(table.money_column)
        if table.money_column
        else lit(None).cast(MONEY_TOTAL_TYPE)
    )
    return df.agg(
        lit(table.name).alias("table_name"),
        lit(table.layer).alias("layer"),
        count("*").alias("row_count"),
        count_distinct(table.id_column).alias("id_count"),
        money_total.alias("money_total"),
    )
