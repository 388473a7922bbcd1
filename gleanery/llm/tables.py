"""Table definitions for a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from gleanery.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)

# Human labels for a subset of the documents: quality is 1 for high-quality text and 0 for low-quality text.
LABELS = Table("labels", "doc_id bigint, quality int")

# Evaluation items that must not appear in any training text.
BENCHMARK = Table("benchmark", "item_id bigint, text string")


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from a corpus directory, including any extra columns."""
    return spark.read.parquet(DOCUMENTS.path_in(data_dir))
