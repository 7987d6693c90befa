"""Archive raw topic records to Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from topicsieve.functions.times import utc_date
from topicsieve.sources.schemas import ARCHIVED_RECORDS_SCHEMA
from topicsieve.sources.topics import TopicSource, with_exact_topic
from topicsieve.streaming.consumer import Consumer


def start_archive(source: TopicSource, path: str, consumer: Consumer) -> StreamingQuery:
    """Stream raw records to Parquet, partitioned by `topic` and `append_date`.

    Spark's file sink writes each record exactly once, even across restarts, and supports only one
    consumer per archive. Use a `RecordTable` on `path` to read the archive from any other job.
    """
    archive_df = consumer.records(source).withColumns(
        {"topic_name": col("topic"), "append_date": utc_date("appended_at")}
    )
    writer = archive_df.writeStream.format("parquet").partitionBy(
        "topic", "append_date"
    )
    return consumer.launch(writer.option("path", path))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read archived records. Filtering on `append_date` enables partition pruning."""
    return with_exact_topic(spark.read.schema(ARCHIVED_RECORDS_SCHEMA).parquet(path))
