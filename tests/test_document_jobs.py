"""Tests for document jobs. The malformed documents are synthetic test data."""

import json
import random

import pytest
from pyspark.sql.functions import col

from landfall.operators.document_schemas import infer_schemas, extract_typed_field
from landfall.operators.documents import (
    to_catalog_rows,
    copied_documents,
    field_inventory,
    flatten_documents,
    sampled_fields,
)
from landfall.plans import documents as jobs
from landfall.queries import documents as ready_made
from landfall.runtime.reporting import JobFailed, MissingSetting
from landfall.schemas import DECLARED_FIELDS
from landfall.sinks.files import JSON_LINES, PARQUET
from landfall.sinks.stored_table import StoredTable
from landfall.sources.documents import ExportedCollections, open_document_store
from tests.building import (
    hours_after_start,
    data_files,
    export_documents,
    inject_failure,
    json_lines,
    rows,
    table,
)


def _make_store(folder, **collections) -> ExportedCollections:
    for name, documents in collections.items():
        export_documents(folder, name, documents)
    return ExportedCollections(str(folder))


def _make_documents(spark, documents):
    texts = [
        document if isinstance(document, str) else json.dumps(document)
        for document in documents
    ]
    records = [("things", f"id{index}", text) for index, text in enumerate(texts)]
    return table(spark, "collection string, object_id string, doc string", records)


def test_high_cardinality_keys_fail_schema_inference_but_can_be_flattened(spark):
    documents_df = _make_documents(
        spark, [{"visits": {f"user{index}": 1}} for index in range(50)]
    )
    assert len(infer_schemas(documents_df)["things"]["visits"].dataType) == 50
    with pytest.raises(
        ValueError, match="too many distinct keys for a table in things"
    ):
        infer_schemas(documents_df, max_chars=200)
    assert flatten_documents(documents_df).count() == 50


def test_merge_writes_single_file_with_all_fields_and_source_collection(
    spark, tmp_path, target
):
    rare_fields = {
        "permit": {"office": {"code": "Q7"}},
        "a.b": 1,
        "we`ird OBJECT<": [{"x": True}],
        "": "no name",
    }
    store = _make_store(
        tmp_path,
        plants=[
            {"name": "Mill", "source": "own", "_id": "own", "gone": None} | rare_fields,
            {},
            '{"name": "cut',
        ],
        products=[
            {"name": "Fuse", "specs": {"volts": "12V"}},
            "[1]",
            '{"twice": 1, "twice": 2}',
        ],
    )
    for _ in range(2):
        jobs.merge_collections(spark, store, ["plants", "products"], target, "20250308")
    assert len(data_files(target)) == 1
    assert sorted(
        json_lines(target), key=lambda document: (document["source"], document["_id"])
    ) == [
        {"_id": "id0", "source": "plants", "name": "Mill"} | rare_fields,
        {"_id": "id1", "source": "plants"},
        {"_id": "id2", "source": "plants"},
        {"_id": "id0", "source": "products", "name": "Fuse", "specs": {"volts": "12V"}},
        {"_id": "id1", "source": "products"},
        {"_id": "id2", "source": "products", "twice": 2},
    ]


def test_output_file_count_depends_only_on_layout(spark, tmp_path, target):
    store = _make_store(tmp_path, left=[{"n": 1}] * 2, right=[{"n": 2}] * 2)
    assert (
        jobs.merge_collections(
            spark, store, ["left", "right"], target, "20250308", JSON_LINES
        ).count()
        == 4
    )
    assert len(data_files(target)) == 2


def test_schema_inference_does_not_modify_shared_session_config(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(spark.conf, "set", None)
    assert _make_store(tmp_path, things=['{"twice": 1, "twice": 2}']).schema(
        spark, "things"
    ).names == ["_id", "twice"]


def test_numeric_and_boolean_casts_accept_only_standard_literals(spark, tmp_path):
    invalid_doc = {
        "sku": "A",
        "price_usd": "1f",
        "capacity_kw": "12d",
        "in_stock": "n",
        "specs": {"units": "12"},
    }
    valid_doc = {
        "sku": "B",
        "price_usd": "1.5",
        "capacity_kw": 12,
        "in_stock": False,
        "specs": {"units": 12},
    }
    folder = _make_store(
        tmp_path, installations=[], products=[invalid_doc, valid_doc]
    ).folder
    merged_df = ready_made.collection_merge(spark, folder)
    assert rows(merged_df, "price_usd", "capacity_kw", "in_stock") == [
        (None, None, None),
        (1.5, 12.0, False),
    ]
    assert rows(ready_made.collection_merge_parquet(spark, folder), "_id", "units") == [
        ("id0", None),
        ("id1", 12.0),
    ]
    assert rows(
        to_catalog_rows(_make_documents(spark, [invalid_doc, valid_doc])),
        "price_usd",
        "in_stock",
    ) == [(None, None), (1.5, False)]


def test_flatten_raises_on_excessive_nesting_instead_of_dropping_document(spark):
    with pytest.raises(Exception, match="nested too deeply"):
        flatten_documents(
            _make_documents(spark, ['{"a":' * 60_000 + "1" + "}" * 60_000])
        ).count()


@pytest.mark.parametrize(
    "order", [["left", "right", "empty"], ["empty", "right", "left"]]
)
def test_parquet_merge_resolves_type_conflicts_in_any_order(
    spark, tmp_path, target, order
):
    store = _make_store(
        tmp_path,
        left=[
            {
                "rating": 3,
                "contact": {"desk": "n"},
                "units": 2,
                "later": None,
                "hollow": {},
            },
            {"rating": 4.5},
        ],
        right=[
            {"rating": "A", "contact": "by post", "units": 2.5, "later": 7, "tags": []}
        ],
        empty=[],
    )
    merged_df = jobs.merge_collections(spark, store, order, target, "20250308", PARQUET)
    assert rows(merged_df, "rating", "contact", "units", "later", "hollow", "tags") == [
        ("3", '{"desk":"n"}', 2.0, None, "{}", None),
        ("4.5", None, None, None, None, None),
        ("A", "by post", 2.5, 7, None, []),
    ]


def test_merge_preserves_keys_differing_only_in_case(spark, tmp_path, target):
    store = _make_store(
        tmp_path,
        things=[
            {"Name": "upper", "name": "lower", "Source": "own", "in": {"a": 1, "A": 2}}
        ],
    )
    merged_df = jobs.merge_collections(
        spark, store, ["things"], target, "20250308", PARQUET
    )
    assert rows(merged_df, "name", "Name_2", "source", "Source_2", "in") == [
        ("lower", "upper", "things", "own", {"a": 1, "A_2": 2})
    ]


def test_reads_collections_exported_as_json_lines(spark, tmp_path):
    (tmp_path / "things.json").write_text(
        '{"_id": {"$oid": "a1"}, "n": 1}\n\n{"_id": "b2", "n": 2.5}\n'
    )
    assert rows(open_document_store(str(tmp_path)).read(spark, "things")) == [
        ("a1", 1.0),
        ("b2", 2.5),
    ]


def test_document_store_requires_address_and_mongodb_database():
    with pytest.raises(MissingSetting, match="address"):
        open_document_store(None)
    with pytest.raises(MissingSetting, match="database"):
        open_document_store("mongodb://db.example")


def test_extracted_field_types_are_independent_of_inferred_schema(spark, tmp_path):
    store = _make_store(
        tmp_path,
        things=[
            {
                "kw": 45,
                "years": 2,
                "place": {"city": "Ode"},
                "at": "2025-03-01T00:00:00Z",
                "tags": ["a", 1],
            },
            {
                "kw": "tbd",
                "years": 2.5,
                "place": "unknown",
                "at": "last spring",
                "tags": "none",
            },
        ],
    )
    documents_df = store.read(spark, "things")
    field_types = {
        "kw": "double",
        "years": "int",
        "place.city": "string",
        "at": "timestamp",
        "tags": "array<string>",
    }
    fields = [
        extract_typed_field(documents_df.schema, *field)
        for field in (*field_types.items(), ("absent.field", "boolean"))
    ]
    assert rows(documents_df.select(*fields)) == [
        (None,) * 6,
        (45.0, 2, "Ode", hours_after_start(0), ["a", "1"], None),
    ]


def test_field_inventory_counts_each_document_once_per_path(spark):
    documents = [
        {
            "n": 1,
            "parts": [{"size": 1}, {"size": 2.5}, {"size": None}],
            "void": None,
            "mix": 1,
        },
        {"n": 1.0, "parts": [], "N": True, "mix": {"a": [[1]]}},
        "not json",
    ]
    assert rows(
        field_inventory(_make_documents(spark, documents)).drop("collection")
    ) == [
        ("N", 1, "boolean", "boolean"),
        ("mix", 2, "integer,object", "string"),
        ("mix.a", 1, "array", "array"),
        ("mix.a[]", 1, "array", "array"),
        ("mix.a[][]", 1, "integer", "integer"),
        ("n", 2, "double,integer", "double"),
        ("parts", 2, "array", "array"),
        ("parts[]", 1, "object", "object"),
        ("parts[].size", 1, "double,integer,null", "double"),
        ("void", 1, "null", "null"),
    ]


def test_flatten_skips_empty_and_malformed_documents(spark):
    flattened_df = flatten_documents(
        _make_documents(spark, [{"a": [{"b": " 7"}, 7, []], "ok": False}, {}, "{"])
    )
    assert rows(flattened_df.drop("collection")) == [
        ("id0", "a[0].b", "string", " 7", None),
        ("id0", "a[1]", "number", None, 7.0),
        ("id0", "a[2]", "array", None, None),
        ("id0", "ok", "boolean", "false", None),
    ]


def test_duplicate_detection_compares_values_and_ignores_json_formatting(spark):
    documents = [
        '{"a": 1.50, "b": {"x": [1, 2], "y": null}}',
        '{"a": 1.5, "b": {"x": [2, 1], "y": null}}',
        '{"_id": "own", "b":{"y":null,"x":[1,2]},"a":1.5}',
        '{"a": "1.5", "b": {"x": [1, 2], "y": null}}',
        *["{broken", "{broken otherwise"],
    ]
    assert rows(copied_documents(_make_documents(spark, documents))) == [
        ("things", "id0", "id2", 2)
    ]


def test_small_collection_is_sampled_in_full(spark):
    documents = [{"a": {"b": None}, "list": [{"hidden": 1}]}, {"a": 1}, {}, "broken"]
    assert rows(
        sampled_fields(_make_documents(spark, documents)).drop("collection")
    ) == [
        ("a", 4, 0.5),
        ("a.b", 4, 0.25),
        ("list", 4, 0.25),
    ]
    assert sampled_fields(_make_documents(spark, [])).count() == 0


def test_sample_of_sorted_collection_is_representative(spark):
    documents = [{"old": 1}] * 14_000 + [{"new": 1}] * 5_500 + [{"rare": 1}] * 500
    actual = rows(
        sampled_fields(_make_documents(spark, documents)), "path", "sampled", "share"
    )
    assert actual == [
        ("new", 1000, pytest.approx(0.275, abs=0.05)),
        ("old", 1000, pytest.approx(0.7, abs=0.05)),
        ("rare", 1000, pytest.approx(0.025, abs=0.02)),
    ]


def test_validation_quarantines_raw_documents_with_all_errors(spark, target):
    valid_doc = {
        **{
            "sku": "",
            "name": "Fuse",
            "category": "parts",
            "price_usd": -3,
            "in_stock": True,
            "extra": 1,
        },
        **{"specs": {"warranty_years": 2}, "added_on": "2024-08-30T09:15:00.5+02:00"},
    }
    documents = [
        valid_doc,
        valid_doc
        | {
            "price_usd": "3.5",
            "in_stock": "true",
            "specs": {"warranty_years": 2.0},
            "name": None,
        },
        valid_doc | {"specs": "none", "added_on": "2024-02-30T09:15:00Z", "sku": 5},
        "{broken",
    ]
    declared_fields = DECLARED_FIELDS["products"]
    output = jobs.validate_collection(
        spark, _make_documents(spark, documents), declared_fields, target, "20250308"
    )
    assert rows(output.accepted()) == [("id0", json.dumps(valid_doc))]
    quarantined = rows(output.quarantined())
    assert [text for _, text, _ in quarantined] == [
        json.dumps(documents[1]),
        json.dumps(documents[2]),
        "{broken",
    ]
    assert [
        {error["field"]: error["problem"] for error in errors}
        for *_, errors in quarantined
    ] == [
        {"name": "missing"}
        | dict.fromkeys(
            ["price_usd", "in_stock", "specs.warranty_years"], "wrong_type"
        ),
        {
            "sku": "wrong_type",
            "specs.warranty_years": "missing",
            "added_on": "wrong_type",
        },
        dict.fromkeys(DECLARED_FIELDS["products"], "missing"),
    ]


PRODUCTS = [
    {
        "sku": "A",
        "name": "older",
        "price_usd": 1,
        "added_on": "2025-03-01T01:00:00+02:00",
    },
    {
        "sku": "A",
        "name": "newest",
        "price_usd": "on request",
        "added_on": "2025-03-01T00:00:00Z",
    },
    {"sku": "A", "name": "undated", "price_usd": 3, "added_on": "soon"},
    {"sku": "a", "name": "lower id", "price_usd": 4},
    {"sku": "a", "name": "higher id", "price_usd": 5},
    {"sku": 7, "name": "numeric sku"},
    "{broken",
]
EXPECTED_CATALOG = [
    ("A", "id1", "newest", None, hours_after_start(0)),
    ("a", "id4", "higher id", 5.0, None),
]


@pytest.mark.parametrize("seed", [1, 2])
def test_catalog_upsert_is_idempotent_and_independent_of_batching_and_order(
    spark, target, seed
):
    ids = [f"id{index}" for index in range(len(PRODUCTS))]
    random.Random(seed).shuffle(ids)
    for batch in (ids[:2], ids[2:], ids[1:4]):
        catalog = jobs.upsert_catalog(
            spark,
            _make_documents(spark, PRODUCTS).filter(col("object_id").isin(batch)),
            target,
        )
    assert (
        rows(catalog.read(), "sku", "object_id", "name", "price_usd", "added_on")
        == EXPECTED_CATALOG
    )


def test_failed_catalog_upsert_leaves_table_unchanged(spark, target):
    rows_before = rows(
        jobs.upsert_catalog(spark, _make_documents(spark, PRODUCTS[:1]), target).read()
    )
    with pytest.raises(JobFailed):
        jobs.upsert_catalog(
            spark,
            inject_failure(_make_documents(spark, PRODUCTS), col("object_id") == "id4"),
            target,
        )
    assert rows(StoredTable(spark, target).read()) == rows_before
