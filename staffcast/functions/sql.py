"""Running generated SQL over DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over(spark: SparkSession, text: str, **frames: DataFrame) -> DataFrame:
    """Run ``text`` with ``{name}`` standing for each DataFrame in ``frames``.

    Other braces in the text (such as regex quantifiers) are kept literally.
    """
    escaped = text.replace("{", "{{").replace("}", "}}")
    for name in frames:
        escaped = escaped.replace("{{" + name + "}}", "{" + name + "}")
    return spark.sql(escaped, **frames)
