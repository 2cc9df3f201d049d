"""A phrase that stands in very many documents with different words before it."""

from __future__ import annotations

from pyspark.sql import functions as F

from candela.llm import passages


def test_different_windows_around_a_common_phrase_are_no_repeats(spark):
    text = F.concat_ws(" ", F.col("id").cast("string"), F.lit("b c d e f g h i j k l m"))
    frame = spark.range(400_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    assert passages.repeated_passages(frame).count() == 0
