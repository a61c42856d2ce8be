"""Serving layer: SQL-friendly casts, schema contract checks and a foreign-key audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared SQL type -> Spark type name of the served column.
SQL_TYPES = {
    "VARCHAR": "string",
    "INT": "int",
    "BIGINT": "bigint",
    "FLOAT": "double",
    "DATE": "date",
    "DATETIME2": "timestamp",
}

PROBLEM_SCHEMA = "table_name string, column_name string, problem string, rows bigint"


def serving_casts(df: DataFrame) -> DataFrame:
    """Every boolean column as 1/0 (NULL kept), for SQL readers without a boolean type."""
    cols = [
        F.col(f.name).cast("int").alias(f.name) if isinstance(f.dataType, T.BooleanType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def check_contract(spark: SparkSession, served: dict[str, DataFrame], declared: list[tuple[str, str, str, int | None]]) -> DataFrame:
    """Problems of served tables against declared columns (table, column, sql_type, max_length).

    'missing' and 'type' come from the schemas; 'too_long' counts non-NULL
    values longer than the declared width, in one aggregation per table.
    Extra columns are not problems and nothing is truncated.
    """
    problems: list[tuple[str, str, str, int | None]] = []
    checks: dict[str, list[tuple[str, int]]] = {}
    for table_name, column, sql_type, width in declared:
        df = served.get(table_name)
        types = {f.name: f.dataType.simpleString() for f in df.schema.fields} if df is not None else {}
        if column not in types:
            problems.append((table_name, column, "missing", None))
            continue
        if types[column] != SQL_TYPES.get(sql_type.upper()):
            problems.append((table_name, column, "type", None))
            continue
        if sql_type.upper() == "VARCHAR" and width is not None:
            checks.setdefault(table_name, []).append((column, int(width)))
    out = spark.createDataFrame(problems, PROBLEM_SCHEMA)
    for table_name, cols in checks.items():
        counts = served[table_name].agg(
            *[F.count_if(F.char_length(F.col(c)) > w).alias(c) for c, w in cols]
        )
        long = counts.unpivot([], [c for c, _ in cols], "column_name", "rows").where(F.col("rows") > 0)
        out = out.unionByName(
            long.select(
                F.lit(table_name).alias("table_name"),
                "column_name",
                F.lit("too_long").alias("problem"),
                F.col("rows").cast("bigint").alias("rows"),
            )
        )
    return out


def orphan_rows(fact: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Rows whose non-NULL key has no parent row (an audit in place of a foreign key)."""
    return fact.where(F.col(key).isNotNull()).join(parents.select(key).distinct(), key, "left_anti")
