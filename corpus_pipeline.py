"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
All stages except the last preserve the ``documents`` schema.

    spark-submit corpus_pipeline.py TABLES_FOLDER NEW_OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastekin.llm import recipe
from tastekin.llm.frames import storing, unwrap_rows
from tastekin.llm.inputs import read_corpus_table
from tastekin.llm.packing import assemble_sequences, pack_pieces
from tastekin.llm.simhash import drop_near_duplicates
from tastekin.llm.substrings import remove_repeated_windows
from tastekin.session import job, start_session
from tastekin.sources.scratch import (
    new_scratch_path,
    short_lived_scratch,
    write_and_scan,
)


@job
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labelled data in ``sf_dir``.

    Rows are scored on text only, so duplicate rows get the same result. Null text is treated as
    empty, and long text is scored by its most toxic passage. All columns are preserved, and empty
    input returns an empty DataFrame.
    """
    return docs.filter(
        recipe.train_toxicity_model(spark, sf_dir).score("text")
        < recipe.TOXICITY_THRESHOLD
    )


@job
def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by SimHash, keeping the smallest id in each near-duplicate group.

    Texts without words form one group. Rows with a null id are dropped, and output ids are unique.
    Long texts are processed in full. All columns are preserved, and empty input returns an empty
    DataFrame.
    """
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_HAMMING_DISTANCE)


@job
def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occurred earlier, and drop documents that are left empty as a result.

    ``n_chars`` is updated for modified documents. Documents without repeats, including null and
    empty ones, are unchanged. Rows with a null id are dropped, and output ids are unique. Long
    texts are processed in full. All columns are preserved, and empty input returns an empty
    DataFrame.
    """
    wrapped_df = docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )
    deduplicated_df = remove_repeated_windows(wrapped_df, recipe.WINDOW_WORDS)
    n_chars = F.expr("if(n_removed > 0, length(text), row.n_chars)")
    remaining_df = deduplicated_df.filter("n_removed = 0 OR n_removed < n_words")
    return unwrap_rows(remaining_df, text=F.col("text"), n_chars=n_chars)


@job
def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, emitting each zero, one or two times.

    An upsampled document appears as two identical rows. A null source is treated as its own
    source, and null text counts as zero words. Duplicate rows get the same result, and text is
    never truncated. All columns are preserved, and empty input returns an empty DataFrame.
    """
    return recipe.plan_source_mix(docs).select(docs, recipe.MIX_BUDGET_RATIO)


@job
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the chunks of ``ids`` into sequences.

    Null or empty text yields one chunk containing only the end-of-document id, and long text is
    split into several chunks. ``doc_id`` is the only input column preserved. Empty input returns
    an empty DataFrame.
    """
    return pack_pieces(recipe.tokenize_documents(docs), recipe.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, with each reading the previous stage's Parquet output.

    A stage's intermediate data is deleted as soon as its output is written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_path = new_scratch_path(spark, name)
        with short_lived_scratch(spark), storing(spark):
            docs = write_and_scan(stage(spark, docs, sf_dir), stage_path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences, as Parquet")
    args = parser.parse_args()
    assemble_sequences(
        run(start_session("corpus pipeline"), args.tables)
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
