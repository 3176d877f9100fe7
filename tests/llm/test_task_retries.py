"""Tests that results are unchanged when failed tasks are retried with reordered rows, as after executor loss."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from landfall.llm.minhash import find_near_duplicates
from landfall.llm.mixing import WeightedSourceMix, repeating_weights
from landfall.llm.packing import tokenize_and_chunk, pack_chunks
from landfall.llm.resharding import write_shards
from landfall.llm.token_counts import count_tokens
from landfall.llm.token_shards import write_token_shards
from tests.building import rows, table
from tests.llm.corpora import replace_words, random_text

OPERATORS = {
    "counts": lambda docs, tokenizer, path: count_tokens(
        docs, tokenizer, max_common=20
    ),
    "token shards": lambda docs, tokenizer, path: write_token_shards(
        docs, path, tokenizer, end_id=2
    ).documents(),
    "packing": lambda docs, tokenizer, path: pack_chunks(
        tokenize_and_chunk(docs, tokenizer, 64, end_id=0), 64
    ),
    "mixing": lambda docs, tokenizer, path: WeightedSourceMix(
        docs, repeating_weights(5, 2, 1)
    ).report(),
    "duplicates": lambda docs, tokenizer, path: find_near_duplicates(docs),
    "shards": lambda docs, tokenizer, path: write_shards(docs, col("doc_id") % 2, path)
    .read()
    .drop("slot"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_deterministic_under_task_retries(spark, tokenizer, tmp_path, name):
    def fail_first_attempt(batches):
        is_first_attempt = TaskContext.get().attemptNumber() == 0
        yield from (batch if is_first_attempt else batch[::-1] for batch in batches)
        if is_first_attempt:
            raise OSError("the executor is gone")

    records = [
        (n, replace_words(random_text(n % 20, 100), n % 3, n), "abc"[n % 3])
        for n in range(60)
    ]
    docs = table(spark, "doc_id long, text string, source string", records).repartition(
        3
    )
    baseline_df = OPERATORS[name](docs, tokenizer, str(tmp_path / "steady"))
    retried_df = OPERATORS[name](
        docs.mapInArrow(fail_first_attempt, docs.schema),
        tokenizer,
        str(tmp_path / "shaky"),
    )
    assert rows(retried_df) == rows(baseline_df)
