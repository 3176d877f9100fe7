"""Tests that compare each built-in query with its reference SQL."""

import inspect

import pytest

from landfall.queries import documents, tables, topics
from landfall.queries.catalog import BUILTIN_QUERIES
from landfall.queries.exports import COLLECTIONS, read_table
from tests.building import rows, values
from tests.comparing import assert_matches_sql, run_sql

SQL = {
    name: getattr(inspect.getmodule(query_fn), f"{name.upper()}_SQL", None)
    for name, query_fn in BUILTIN_QUERIES.items()
}


@pytest.mark.parametrize("name", [name for name in SQL if SQL[name]])
def test_result_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(BUILTIN_QUERIES[name](spark, data_dir), data_dir, SQL[name])


def test_published_payloads_match_outbox(spark, data_dir):
    assert_matches_sql(
        topics.topic_publish(spark, data_dir).drop("msg_value"),
        data_dir,
        topics.PUBLISHED_VALUES_SQL,
    )


def test_sampled_field_frequencies_approximate_full_collections(spark, data_dir):
    collection_sizes = {
        name: read_table(spark, data_dir, name).count() for name in COLLECTIONS
    }
    exact_frequencies = {
        (field["collection"], field["path"]): field["documents"]
        / collection_sizes[field["collection"]]
        for field in run_sql(
            data_dir, documents.COLLECTION_SCHEMA_INFERENCE_SQL
        ).to_pylist()
        if "[]" not in field["path"]
    }
    sampled_fields = rows(documents.sampled_schema_inference(spark, data_dir))
    assert {
        key for key, frequency in exact_frequencies.items() if frequency >= 0.02
    } <= {row[:2] for row in sampled_fields}
    for collection, path, sample_size, frequency in sampled_fields:
        assert sample_size == min(1000, collection_sizes[collection])
        assert frequency == pytest.approx(exact_frequencies[collection, path], abs=0.08)


def test_balanced_scan_reads_all_brokers_in_similarly_sized_partitions(spark, data_dir):
    scanned_df = tables.table_balanced_scan(spark, data_dir)
    assert_matches_sql(scanned_df.drop("slice_no"), data_dir, tables.EVERY_BROKER_SQL)
    partition_sizes = values(scanned_df.groupBy("slice_no").count(), "count")
    assert len(partition_sizes) == 8
    assert max(partition_sizes) <= 1.3 * sum(partition_sizes) / 8
