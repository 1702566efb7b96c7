"""Production settings shared by the standalone jobs and the corpus pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastekin.llm.inputs import read_corpus_table
from tastekin.llm.mixing import Mix
from tastekin.llm.pieces import tokenize_into_pieces
from tastekin.llm.toxicity import ToxicityModel

TOXICITY_THRESHOLD = 0.3
# Hold out a quarter of the labels to evaluate the classifier.
HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 4 = 2"

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
WINDOW_WORDS = 20
MIN_REPEAT_BYTES = 100
MIN_COSINE = 0.9
BENCHMARK_WINDOW_WORDS = 10
# Quality filters, keyed by the letter that identifies each one in a filter order.
FILTERS = {
    "A": "short",
    "B": "repetitive",
    "C": "shouting",
    "D": "symbols",
    "E": "copy",
}

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET_RATIO = 1.5
MAX_PASSES = 2

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
PACKING_TOKENIZER = "word_bpe_49k.json"
CHAT_VOCABULARY = "byte_bpe_50k.tiktoken"
WORD_PIECE_VOCABULARY = "piece_bpe_32k.model"


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train the toxicity classifier on the documents in ``folder``, excluding held-out labels."""
    train_labels = read_corpus_table(spark, folder, "labels").filter(
        f"NOT ({HOLDOUT_PREDICATE})"
    )
    return ToxicityModel.fit(
        read_corpus_table(spark, folder, "documents"), train_labels
    )


def plan_source_mix(docs: DataFrame) -> Mix:
    """Build the sampling plan for mixing the documents' sources."""
    return Mix.of(docs, SOURCE_WEIGHTS, [MIX_BUDGET_RATIO], MAX_PASSES)


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit in one sequence, adding a checksum per piece."""
    pieces = tokenize_into_pieces(
        docs, PACKING_TOKENIZER, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))
