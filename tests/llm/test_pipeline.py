"""Test that each pipeline stage removes the expected content and leaves clean documents intact."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpus import TextGenerator, make_documents_df
from tests.support import make_df
from topicsieve.workspace import materialize


def write_dataset(spark, output_dir, rows, labels):
    docs = make_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs.write.parquet(str(output_dir / "documents.parquet"))
    make_df(spark, "doc_id bigint, toxic bigint", labels).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write a synthetic dataset with a test case per stage. The word "zorp" marks toxic texts."""
    generator = TextGenerator(1)
    texts = {i: generator.text(40) + " zorp" * (i % 4 == 0) for i in range(200)}
    line = generator.text(20)
    passage = generator.text(60)
    words = generator.words(200)
    texts |= {
        301: f"{line}\n{generator.text(30)}",
        302: f"own words here\n{line} more",
        303: " ".join(words),
        304: " ".join(words[:100]) + "\n" + " ".join(words[101:]),
        305: f"{generator.text(100)} {passage} {generator.text(100)}",
        306: f"before:{passage}:after",
        307: " ".join(f"w{i}" for i in range(50_000)),
        308: None,
        309: texts[1],
        None: generator.text(10),
    }
    rows = [*texts.items(), (2, texts[2])]
    labels = [(i, int(i % 4 == 0)) for i in range(160)]
    return write_dataset(spark, tmp_path_factory.mktemp("planted"), rows, labels)


def test_each_stage_drops_and_modifies_expected_documents(spark, planted):
    docs = spark.read.parquet(f"{planted}/documents.parquet")
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    stage_diffs = []
    for _, stage in cleaning_stages:
        input_texts, input_dtypes = (
            dict(docs.select("doc_id", "text").collect()),
            docs.dtypes,
        )
        docs = materialize(stage(spark, docs, planted))
        rows = docs.collect()
        assert docs.dtypes == input_dtypes
        assert all(
            row.score == "score" and row.kept_text == "kept_text" for row in rows
        )
        assert all(row.text is None or row.n_chars == len(row.text) for row in rows)
        modified = {
            row.doc_id: row.text for row in rows if row.text != input_texts[row.doc_id]
        }
        stage_diffs.append(
            (input_texts.keys() - {row.doc_id for row in rows}, modified)
        )
    assert stage_diffs == [
        (set(range(0, 200, 4)), {}),
        ({309}, {302: "own words here"}),
        ({304}, {}),
        (set(), {306: "before::after"}),
    ]
    packed_ids_df = (
        packing_stage(spark, docs, planted)
        .filter("start = 0")
        .orderBy("doc_id")
        .select("doc_id")
    )
    assert (
        packed_ids_df.collect()
        == docs.select("doc_id").distinct().orderBy("doc_id").collect()
    )


def test_empty_dataset_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_dataset(spark, tmp_path, [], [])).collect()
        == []
    )
