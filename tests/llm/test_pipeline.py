import pytest

import corpus_pipeline
from aeroclime.llm.relations import stored
from tests.llm.corpora import documents, generate_text


@pytest.fixture
def planted_dir(spark, tmp_path):
    """Write a synthetic corpus in which IDs below 200 are clean and the rest are toxic, low quality or duplicates."""
    clean = [generate_text(seed, 60 + seed) for seed in range(199)] + [
        generate_text(199, 30_000)
    ]
    insults = ["nitwit"] * 30 + ["n 1 t w 1 t"] * 10
    toxic = [
        f"{generate_text(seed, 60)} {insult} {generate_text(1000 + seed, 20)}"
        for seed, insult in enumerate(insults, 200)
    ]
    low_quality = [
        generate_text(seed, 150).upper().replace(" ", "!! ") for seed in range(240, 260)
    ]
    low_quality += [None, "", "too short", "again " * 99]
    duplicates = [clean[7]] * 100 + [
        f"{clean[150]} and more",
        clean[199].replace(" ", "\n", 5),
    ]
    texts = clean + toxic + low_quality + duplicates
    documents(spark, [*texts, clean[3]], [*range(len(texts)), 3]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels = [(doc_id, 1, int(doc_id >= 200)) for doc_id in range(40, 230)] + [
        (245, 0, 0),
        (2, None, None),
    ]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    return str(tmp_path)


def test_each_stage_removes_only_its_target_documents(spark, planted_dir):
    docs_df = spark.read.parquet(f"{planted_dir}/documents.parquet")
    expected_ids_by_stage = [
        [*range(200), *range(240, 366), 3],
        [*range(200), *range(264, 366), 3],
        range(200),
    ]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage
    ):
        filtered_df = stored(stage(spark, docs_df, planted_dir), name)
        assert filtered_df.dtypes == docs_df.dtypes
        assert sorted(row.doc_id for row in filtered_df.collect()) == sorted(
            expected_ids
        ), name
        docs_df = filtered_df
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, planted_dir)
    assert {row.doc_id for row in packed_df.collect()} == set(range(200))
    assert sorted(corpus_pipeline.run(spark, planted_dir).collect()) == sorted(
        packed_df.collect()
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
