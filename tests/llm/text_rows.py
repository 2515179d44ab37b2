"""Rows that every text operator must handle, made up for the tests, and a way to store them."""

from pyspark.sql import types as T

DOCS = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
    T.StructField("kept", T.StringType()), T.StructField("score", T.StringType()), T.StructField("hits", T.StringType()),
])

ODD_TEXTS = [
    None, "", " ", "\n\n", "one", "One", "ONE", "É", "é", "two words", "a  b \n c", "!!! ???", "\x00 \x1f x",
    "<|endoftext|> is text", "x" * 5000, "🙂 " * 40, "same text here for all", "same text here for all",
]


def store(spark, folder, rows, schema=DOCS, name="documents"):
    path = str(folder / f"{name}.parquet")
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(path)
    return spark.read.parquet(path)
