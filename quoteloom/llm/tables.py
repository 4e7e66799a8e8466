"""Schemas and readers for the corpus tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from quoteloom.sources.folder import DataFolder
from quoteloom.tables import Table

DOCUMENTS = Table(
    "documents",
    ("doc_id bigint", "text string", "lang string", "source string", "n_chars bigint"),
)

LABELS = Table("labels", ("doc_id bigint", "quality int", "toxic int"))

PAGES = Table("pages", ("page_id bigint", "url string", "html string"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).read(DOCUMENTS, spread=True)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).read(LABELS)


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).read(PAGES)
