"""Tests for the corpus pipeline, running each stage on the previous stage's output."""

from collections import Counter

import corpus_pipeline
from landfall.llm.corpus import materialize_and_clean_shuffle
from tests.building import export_table, rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    replace_words,
    random_text,
    split_words,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABEL_SCHEMA = "doc_id long, quality int"


def test_each_stage_produces_expected_output(spark, tmp_path, library_ids):
    clean_rows = [(n, random_text(n, 100)) for n in range(60)]
    low_quality_rows = [
        (100 + n, random_text(100 + n, 100).replace(" ", " ### $$$ "))
        for n in range(20)
    ]
    duplicate_rows = [
        (200, random_text(0, 100)),
        (201, replace_words(random_text(1, 100), 1, 0)),
    ]
    # The email address is synthetic.
    pii_row = (300, f"{random_text(300, 100)} kim@example.com")
    records = [
        (doc_id, text, None, ["a", "b", None][(doc_id or 0) % 3], None)
        for doc_id, text in (
            *clean_rows,
            *low_quality_rows,
            *duplicate_rows,
            pii_row,
            *EDGE_CASE_ROWS,
        )
    ]
    export_dir = export_table(
        tmp_path,
        "labels",
        LABEL_SCHEMA,
        [(9003, 1), (100, 0), *((n, 1) for n in range(30))],
    )
    docs = make_corpus(spark, records, SCHEMA)
    outputs = {}
    columns = docs.columns
    for stage_name, stage in corpus_pipeline.STAGES[:-1]:
        docs, _ = materialize_and_clean_shuffle(
            stage(spark, docs, export_dir), stage_name
        )
        assert docs.columns == columns
        outputs[stage_name] = Counter(rows(docs, "doc_id", "text"))

    valid_edge_cases = [row for row in EDGE_CASE_ROWS if len(split_words(row[1])) >= 50]
    assert outputs["quality_rules"] == Counter(
        [*clean_rows, *duplicate_rows, pii_row, *valid_edge_cases]
    )
    assert outputs["near_duplicates"] == Counter(
        [*clean_rows, pii_row, *set(valid_edge_cases)]
    )
    assert outputs["personal_data"] == Counter(
        [*clean_rows, (300, f"{random_text(300, 100)} [EMAIL]"), *set(valid_edge_cases)]
    )
    assert (
        set(outputs["mixing"]) <= set(outputs["personal_data"])
        and max(outputs["mixing"].values()) == 3
    )
    assert docs.filter("NOT n_chars <=> length(text)").isEmpty()

    chunks = rows(corpus_pipeline.pack(spark, docs, export_dir), "length", "offset")
    assert sum(length for length, _ in chunks) == sum(
        len(library_ids(t)) + 1 for _, t in outputs["mixing"].elements()
    )
    assert (
        max(length + offset for length, offset in chunks)
        <= corpus_pipeline.SEQUENCE_LENGTH
    )


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    export_table(tmp_path, "labels", LABEL_SCHEMA, [])
    assert (
        rows(
            corpus_pipeline.run(spark, export_table(tmp_path, "documents", SCHEMA, []))
        )
        == []
    )
