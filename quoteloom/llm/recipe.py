"""Production parameters shared by the corpus queries and the pipeline."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, crc32

from quoteloom.llm.packing import attention_costs
from quoteloom.llm.tables import read_documents, read_labels
from quoteloom.llm.toxicity import ToxicityModel, train_toxicity_model
from quoteloom.llm.url_filter import UrlRule

HELD_OUT_FOLD = 2
LANGUAGE_MODEL_FOLDS = 7
LANGUAGE_MODEL_ORDER = 2

TOXICITY_FOLDS = 4
TOXICITY_THRESHOLD = 0.3

URL_RULES = (
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)

# Hostname keywords that indicate adult, gambling, drug, advertising and spam sites.
BLOCKED_HOST_KEYWORDS = (
    "adult",
    "porn",
    "xxx",
    "bets",
    "casino",
    "poker",
    "pills",
    "viagra",
    "ads",
    "tracker",
    "spam",
)

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
REPEAT_WINDOW_BYTES = 200

SOURCE_WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3

TOKENIZER = "piece_bpe_32k.model"
TOKEN_LIMIT = 4_096
SEQUENCE_COSTS = attention_costs([512, 1_024, 2_048, TOKEN_LIMIT])


def is_held_out(n_folds: int) -> Column:
    """Return whether a row is in the held-out fold, based on the CRC32 of ``doc_id``. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        HELD_OUT_FOLD
    )


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels in ``data_dir``, excluding the held-out fold."""
    labels = read_labels(spark, data_dir).filter(~is_held_out(TOXICITY_FOLDS))
    return train_toxicity_model(read_documents(spark, data_dir), labels)
