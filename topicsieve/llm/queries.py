"""Queries that run each corpus operator with production settings on a dataset directory.

The tables are `documents` (doc_id, text, lang), `labels` (doc_id, toxic), `embeddings` (vec_id,
embedding) and `pages` (page_id, url). Long outputs are reported as lengths and digests.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, floor, isnotnull, octet_length, sha2, size

from topicsieve.llm.frames import read_table, sanitize_text
from topicsieve.llm.language import identify_language, train_language_model
from topicsieve.llm.line_dedup import dedup_lines
from topicsieve.llm.near_dedup import near_duplicate_classes
from topicsieve.llm.neighbours import nearest_neighbours
from topicsieve.llm.packing import pack_documents
from topicsieve.llm.suffix_dedup import remove_duplicate_spans
from topicsieve.llm.tokenizer import load_tokenizer, round_trip
from topicsieve.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from topicsieve.llm.url_filter import filter_urls

# Tokenizer file name in $TOKENIZER_DIR, and the end-of-document token id used for packing.
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2

# Hold out 1 in 5 documents from all training, and sample 1 in 100 vectors as queries.
FOLDS = 5
QUERY_SAMPLE_INTERVAL = 100

URL_RULES = [
    {"verdict": "block", "host": "net", "path": "/"},
    {"verdict": "allow", "host": "example.net", "path": "/en/"},
    {"verdict": "block", "host": "example.com", "path": "/de/"},
    {"verdict": "allow", "host": "org", "path": "/fr/"},
]

URL_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (VALUES
    ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
    ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), parts AS (
    SELECT row_number() OVER () AS row_no, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts p LEFT JOIN rules r
  ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(rule) DESC) = 1
"""


def held_out() -> Column:
    """Return a boolean column marking documents in the holdout fold, which no model trains on."""
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(0).alias("held_out")


def toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents outside the holdout fold."""
    labels = read_table(spark, sf_dir, "labels").filter(~held_out())
    return train_toxicity(read_table(spark, sf_dir, "documents"), labels)


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and report the removed lines and remaining text."""
    result = dedup_lines(read_table(spark, sf_dir, "documents"))
    n_removed = size("removed_lines").alias("n_removed")
    return result.select("doc_id", "n_lines", n_removed, "removed_lines", "kept_text")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove spans of 50+ bytes seen in earlier documents, and report counts and a result digest."""
    n_bytes = octet_length(sanitize_text("text")).cast("long")
    return remove_duplicate_spans(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_round_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    round_trip_col = round_trip("text", load_tokenizer(TOKENIZER_FILE)).alias("trip")
    docs = read_table(spark, sf_dir, "documents").select("doc_id", round_trip_col)
    return docs.select(
        "doc_id",
        floor(octet_length("trip.ids") / 4).alias("n_tokens"),
        sha2("trip.ids", 256).alias("ids_sha256"),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate class, flagging all but the smallest id as duplicates."""
    classes = near_duplicate_classes(read_table(spark, sf_dir, "documents"))
    is_duplicate = ~col("doc_id").eqNullSafe(col("class_id"))
    return classes.select(
        "doc_id", "class_id", "class_size", is_duplicate.alias("is_duplicate")
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all vectors for the ten approximate nearest neighbours of each sampled query."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `URL_RULES` to each page. Pages with no matching rule are allowed."""
    rules = spark.createDataFrame(pa.Table.from_pylist(URL_RULES))
    verdicts = filter_urls(read_table(spark, sf_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the toxicity score and predicted label for each document."""
    scored = score_toxicity(
        read_table(spark, sf_dir, "documents"), toxicity_model(spark, sf_dir)
    )
    return scored.select("doc_id", held_out(), "score", "predicted")


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each piece's position in the training sequences and a checksum of its token ids."""
    docs = read_table(spark, sf_dir, "documents")
    pieces = pack_documents(docs, load_tokenizer(TOKENIZER_FILE), END_ID)
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the non-holdout documents."""
    docs = read_table(spark, sf_dir, "documents")
    model = train_language_model(docs.filter(isnotnull("doc_id") & ~held_out()))
    return identify_language(docs, model).select(
        "doc_id", held_out(), "lang_pred", "score"
    )
