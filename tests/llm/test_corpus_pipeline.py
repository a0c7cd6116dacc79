"""The corpus pipeline on rows made up for the tests."""

from __future__ import annotations

import corpus_pipeline


def test_repeated_rows_and_rows_without_id_reach_the_sequences(spark, tmp_path):
    text = lambda name, size: " ".join(f"the {name}{i}" for i in range(size))
    rows = [(1, text("long", 90)), (1, text("long", 90)), (2, text("short", 30)), (2, text("short", 30)),
            (3, text("once", 90)), (None, text("nameless", 90)), (None, text("unnamed", 90))]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(str(row.doc_id) for row in packed) == ["1", "2", "3", "None", "None"]


def test_odd_rows_pass_all_stages(spark, tmp_path):
    """Null, empty and very long texts, and columns with names that the stages use themselves."""
    names = ["n_lines", "left", "removed_from", "removed", "copy_number", "kept_id", "row", "kept"]
    rows = [(1, None), (2, ""), (3, " ".join(f"the {i}" for i in range(300_000))), (None, None), (4, " ".join(f"of 10{i}" for i in range(90)))]
    docs = spark.createDataFrame([(*row, *names) for row in rows], "doc_id long, text string, " + ", ".join(f"{n} string" for n in names))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert {tuple(row)[2:] for row in docs.collect()} == {tuple(names)}
    assert sorted(row.doc_id for row in docs.collect()) == [3, 4]


def test_passages_stay_where_they_come_first(spark):
    passage = " ".join(f"päs{i}" for i in range(55))
    texts = {1: f"one \ufffd {passage} end", 2: f"two \ufffd é{passage}ü end", 3: f"{passage} {passage}"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {row.doc_id: row.text for row in corpus_pipeline.drop_passages(spark, docs, "").collect()}
    assert got == {1: texts[1], 2: "two \ufffd éü end"}
