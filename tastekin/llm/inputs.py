"""Readers for the corpus tables (``<table>.parquet``) and path resolution for vocabulary files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
    "benchmark": "item_id BIGINT, text STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}


def read_corpus_table(
    spark: SparkSession, input_dir: str, table_name: str
) -> DataFrame:
    """Read a corpus table with its declared schema, preserving 64-bit types found in the file."""
    path = f"{input_dir}/{table_name}.parquet"
    wide_fields = {
        field.name: field
        for field in spark.read.parquet(path).schema
        if field.dataType.simpleString() in ("bigint", "array<double>")
    }
    fields = [
        wide_fields.get(field.name, field)
        for field in StructType.fromDDL(SCHEMAS[table_name])
    ]
    return spark.read.schema(StructType(fields)).parquet(path)


def resolve_vocabulary_path(path: str) -> Path:
    """Resolve a relative path against ``TOKENIZER_DIR``; return an absolute path unchanged.

    Only the driver reads the file. Executors receive its contents as a broadcast variable.
    """
    if Path(path).is_absolute():
        return Path(path)
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give the absolute path of {path}, or set TOKENIZER_DIR to its folder."
        )
    return Path(os.environ["TOKENIZER_DIR"], path)
