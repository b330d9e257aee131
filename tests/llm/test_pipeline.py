import os

import corpus_pipeline
import pytest

from bourse.workspace import checkpoint_root


def _tables(spark, folder, docs):
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, "one two three four five six seven eight nine ten eleven")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def _intermediate(spark):
    root = checkpoint_root(spark).removeprefix("file:")
    return {os.path.join(d, x) for d, dirs, _ in os.walk(f"{root}/bourse") for x in dirs if len(x) == 32}


@pytest.mark.parametrize("rows", [0, None])
def test_all_stages(spark, data_dir, scratch, rows):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    _tables(spark, scratch, docs if rows is None else docs.limit(rows))
    before = _intermediate(spark)
    got = corpus_pipeline.run(spark, scratch)
    assert (got.count() > 50) if rows is None else got.count() == 0
    # Only the token files and the table of the last stage stay.
    assert len(_intermediate(spark) - before) == 2
