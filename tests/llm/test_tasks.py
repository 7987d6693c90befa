"""Tests for the helpers shared by all operators."""

import os
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, xxhash64

from tests.llm.corpus import words_of
from topicsieve.llm import frames, tasks
from topicsieve.llm.words import hash_words
from topicsieve.workspace import materialize


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aAb1 .\néÉ漢😀—\u0301\0", max_size=40), max_size=6)
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = hash_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [words_of(text) for text in texts]
    assert np.diff(offsets).tolist() == [len(words) for words in expected]
    words = [word for text_words in expected for word in text_words]
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


def test_rebatch_is_independent_of_input_batch_boundaries():
    input_batch = pa.record_batch({"text": ["x" * (i * 37 % 300) for i in range(200)]})
    batches = list(tasks.rebatch([input_batch], 1000))
    assert (
        list(tasks.rebatch([input_batch[i : i + 7] for i in range(0, 200, 7)], 1000))
        == batches
    )
    assert pa.concat_batches(batches) == input_batch
    assert max(batch.nbytes for batch in batches) < 1400


def test_pack_records_groups_records_by_bucket():
    records = np.array(
        [(i, b"%03d" % i) for i in range(100)], [("no", "i4"), ("raw", "V3")]
    )
    buckets, payloads = tasks.pack_records(records, records["no"] % 7)
    for bucket, payload in zip(buckets, payloads, strict=True):
        unpacked = tasks.unpack_records(
            pa.record_batch({"parcel": [payload]}), records.dtype
        )
        assert sorted(unpacked.tolist()) == records[bucket::7].tolist()


def test_array_aggregator_covers_all_partitions(spark):
    def update_counts(counts, batch):
        np.add.at(counts, batch["id"].to_numpy() % 130, 1)

    assert (
        tasks.ArrayAggregator(200)
        .over(spark.range(0, 1300, 1, 5), update_counts)
        .tolist()
        == [10] * 130 + [0] * 70
    )


def test_sample_per_class_caps_large_classes_and_preserves_small_classes(spark):
    df = spark.range(5000).withColumn("kind", col("id") < 7)
    sample_df = frames.sample_per_class(df.union(df), "kind", xxhash64("id"), 50)
    assert dict(sample_df.groupBy("kind").count().collect()) == {True: 7, False: 50}


def test_working_space_deletes_intermediate_files_and_preserves_result(spark):
    original_conf = spark.conf.getAll
    with frames.working_space(spark) as save_result:
        intermediate_df = materialize(spark.range(5))
        result = save_result(intermediate_df)
    assert result.count() == 5
    assert not any(
        os.path.exists(urlparse(path).path) for path in intermediate_df.inputFiles()
    )
    assert spark.conf.getAll == original_conf
