"""Corpus pipeline: filter toxic documents, deduplicate, and pack into training sequences.

Each stage consumes the output of the previous stage. All stages except the last preserve the input
schema and keep `n_chars` in sync with the text. See each operator for how it handles null and
empty texts, null ids and duplicate rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, struct, when

from topicsieve.llm import frames, queries
from topicsieve.llm.line_dedup import dedup_lines
from topicsieve.llm.near_dedup import drop_near_duplicates
from topicsieve.llm.packing import pack_documents
from topicsieve.llm.suffix_dedup import remove_duplicate_spans
from topicsieve.llm.tokenizer import load_tokenizer
from topicsieve.llm.toxicity import score_toxicity
from topicsieve.workspace import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the dataset's labelled documents.

    Documents scoring exactly 0.5 are kept, since a model with no training data returns that score.
    """
    scored_df = score_toxicity(_wrap_rows(docs), queries.toxicity_model(spark, sf_dir))
    return scored_df.filter(col("score") <= 0.5).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents that become blank."""
    return _apply_kept_text(dedup_lines(_wrap_rows(docs)), size("removed_lines") > 0)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact and near-duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that appear in an earlier document and drop documents that become blank."""
    return _apply_kept_text(remove_duplicate_spans(_wrap_rows(docs)), size("spans") > 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into 4,096-token sequences, returning one row per piece."""
    pieces_df = pack_documents(
        docs, load_tokenizer(queries.TOKENIZER_FILE), queries.END_ID
    )
    return pieces_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("suffix_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the documents table, staging results as Parquet in the shared directory."""
    docs = frames.read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with frames.working_space(spark) as persist_result:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return persist_result(final_stage(spark, docs, sf_dir))


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest all columns in `row` so they cannot be overwritten."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def _apply_kept_text(result_df: DataFrame, is_changed: Column) -> DataFrame:
    updated_row = col("row").withField("text", col("kept_text"))
    if "n_chars" in result_df.schema["row"].dataType.names:
        updated_row = updated_row.withField("n_chars", length("kept_text"))
    filtered_df = result_df.filter(~is_changed | col("kept_text").rlike(r"\S"))
    row = when(is_changed, updated_row).otherwise(col("row"))
    return filtered_df.select(row.alias("row")).select("row.*")
