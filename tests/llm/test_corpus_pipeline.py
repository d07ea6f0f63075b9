"""The pipeline over real tables, with odd rows."""

import corpus_pipeline
from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.jaccard_join import keep_one_of_each_group
from tillroll.llm.site_boilerplate import drop_boilerplate


def test_stages_hand_on_what_they_keep(spark, data_dir):
    folder = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.store(stage(spark, docs, folder), f"test-{name}")
        assert docs.columns == columns
        assert (docs.count() == left) if name == "line_dedup" else (0.7 * left < docs.count() < left), name
        left = docs.count()
    out = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert out.count() == left and out.where("ids is null").count() == 0


def test_empty_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, f"{data_dir}/odd")
    assert docs.count() == 0


def test_stages_accept_any_column_name(spark):
    """Columns named like those that the operators use themselves pass through."""
    # Texts made up for the test.
    item = "which river runs through the old town of the capital city"
    texts = ["one two three four five six seven", "one two three four five six seven", f"so {item} then", None, ""]
    names = ["_id", "_lines", "_site", "_kept", "_first", "_node", "_rows", "_gone", "_hash", "_text"]
    rows = [(i, "a", text, *[f"{name} {i}" for name in names]) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ["doc_id", "source", "text", *names]).replace("doc_id string", "doc_id long"))
    benchmark = spark.createDataFrame([("q", item)], "item_id string, text string")
    for result, left in (
        (drop_boilerplate(docs).drop("n_dropped_lines"), {0, 1, 2, 3, 4}),
        (keep_one_of_each_group(docs), {0, 2, 3, 4}),
        (drop_contaminated(docs, benchmark), {0, 1, 3, 4}),
    ):
        assert result.columns == docs.columns
        assert sorted(map(tuple, result.collect())) == [r for r in rows if r[0] in left]
