"""Test the corpus pipeline stages, both chained together and in isolation."""

import corpus_pipeline
from fiberbooks.sources.scratch import materialize
from tests.builders import to_multiset, make_df
from tests.llm.texts import edited, prose

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_chained_stages_handle_edge_case_rows_and_column_collisions(spark):
    footer = prose("footer", 15)
    long_text = prose(9, 20_000)
    texts = {
        1: f"{prose(1, 200)}\n{footer}",
        2: f"{prose(2, 200)}\n{footer}",
        3: f"{prose(1, 200)}\n{footer}",
        4: edited(prose(2, 200), 2, 0),
        5: "too short",
        6: None,
        None: long_text,
    }
    rows = [
        (doc_id, text, None, None, None, "mine", 7) for doc_id, text in texts.items()
    ]
    docs = make_df(
        f"{DOCUMENTS_SCHEMA}, kept string, n_removed_lines int", *rows, rows[1]
    )
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert (
            docs.dtypes
            == make_df(f"{DOCUMENTS_SCHEMA}, kept string, n_removed_lines int").dtypes
        )
        docs = outputs[name] = materialize(stage(spark, docs, "unused"))

    assert to_multiset(outputs["quality_rules"], "doc_id") == to_multiset(
        [1, 2, 2, 3, 4, None]
    )
    deduped = (2, prose(2, 200), len(prose(2, 200)))
    unchanged = [(doc_id, texts[doc_id], None) for doc_id in (1, 4, None)]
    assert to_multiset(
        outputs["line_dedup"], "doc_id", "text", "n_chars"
    ) == to_multiset([*unchanged, deduped, deduped])
    assert to_multiset(outputs["near_dedup"], "doc_id") == to_multiset([1, 2, None])
    doc_counts = to_multiset(outputs["source_mix"], "doc_id")
    assert doc_counts.keys() == {1, 2, None} and set(doc_counts.values()) == {1, 2}
    assert set(to_multiset(outputs["source_mix"], "kept", "n_removed_lines")) == {
        ("mine", 7)
    }
    assert (
        to_multiset(
            outputs["byte_bpe"].filter("round_trips and n_tokens = size(ids)"), "doc_id"
        )
        == doc_counts
    )


def test_drops_near_duplicate_after_line_dedup_removes_shared_lines(spark, tmp_path):
    lines = [prose(n, 60) for n in range(6)]
    texts = {
        1: "\n".join(lines),
        2: "\n".join([*lines[:4], *(edited(line, 1, 0) for line in lines[4:])]),
        3: f"{prose('own', 200)}\n{lines[0]}",
        4: f"{lines[1]}\nOnly a stub is left.",
    }
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()]
    make_df(DOCUMENTS_SCHEMA, *rows).write.parquet(f"{tmp_path}/documents.parquet")
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = session.conf.get(config_key)
    assert to_multiset(
        corpus_pipeline.run(session, str(tmp_path)), "doc_id"
    ).keys() == {1, 3}
    assert session.conf.get(config_key) == original_value


def test_each_stage_handles_edge_case_rows_in_isolation(spark, small_data):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        *[(4, prose(4), None, None, None, 7, 8)] * 2,
        (None, prose(5)),
    ]
    docs = make_df(f"{DOCUMENTS_SCHEMA}, key int, earlier int", *rows)
    outputs = {
        name: materialize(stage(spark, docs, small_data))
        for name, stage in corpus_pipeline.STAGES
    }
    assert all(
        df.dtypes == docs.dtypes for name, df in outputs.items() if name != "byte_bpe"
    )
    assert to_multiset(outputs["quality_rules"], "doc_id") == to_multiset([4, 4, None])
    assert to_multiset(outputs["line_dedup"]) == to_multiset(docs)
    assert to_multiset(outputs["near_dedup"], "doc_id", "earlier") == to_multiset(
        [(1, None), (4, 8), (None, None)]
    )
    assert to_multiset(outputs["source_mix"], "doc_id").keys() == {4, None}
    assert to_multiset(
        outputs["byte_bpe"].filter("round_trips and n_tokens = 0"), "doc_id"
    ) == to_multiset([1, 2])


def test_pipeline_handles_empty_input(spark, tmp_path):
    make_df(DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (result.columns, result.count()) == (
        ["doc_id", "source", "n_tokens", "ids", "round_trips"],
        0,
    )
