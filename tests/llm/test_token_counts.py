import os
import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from cratehouse.llm.arrays import mix64
from cratehouse.llm.token_counts import (
    TOKENIZER_FILE,
    TokenCountCache,
    count_tokens,
    document_token_counts,
)
from tests.llm.corpora import make_documents_df, edge_case_rows
from tests.support import sort_rows, read_rows, collect_tuples


@pytest.fixture(scope="module")
def encoded_length():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize("table_entries", [0, 1000])
def test_counts_match_reference_tokenizer(spark, encoded_length, table_entries):
    # Deliberately garbled synthetic text that exercises every pre-tokenization rule.
    rng = random.Random(9)
    parts = [*"'''   \n\t\r\x1c\x85 　stmdS1²٣é́ก😀!<|\0", "re", "ve", "ll", "the"]
    parts += ["<|endoftext|>", "<|endoftext"]
    rows = [
        (doc_id, "".join(rng.choices(parts, k=rng.randint(1, 25))))
        for doc_id in range(6000)
    ]
    code_points = [
        point for point in range(0, 0x32000, 7) if not 0xD800 <= point < 0xE000
    ]
    rows += [
        (-1, "".join(f"a{chr(point)}'s 1{chr(point)}  " for point in code_points)),
        *edge_case_rows(),
    ]
    result = count_tokens(
        make_documents_df(spark, rows, "n_tokens"), table_entries=table_entries
    )
    expected = sort_rows((doc_id, text, encoded_length(text)) for doc_id, text in rows)
    assert collect_tuples(result) == expected


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, encoded_length):
    docs = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert collect_tuples(count_tokens(docs), "n_tokens") == [(encoded_length("a�b"),)]


def test_full_cache_returns_miss_or_correct_count():
    cache = TokenCountCache(1000)
    hashes = mix64(np.arange(5000))
    lengths = np.arange(1, 5001)
    cache.put(hashes[:400], lengths[:400])
    assert np.count_nonzero(cache.get(hashes)) > 350
    cache.put(hashes[400:], lengths[400:])
    cached_lengths = cache.get(hashes)
    assert ((cached_lengths == 0) | (cached_lengths == lengths)).all()


def test_handles_empty_input_and_rejects_unsupported_tokenizer(spark):
    assert count_tokens(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        count_tokens(
            make_documents_df(spark, []),
            f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json",
        )


def test_job_counts_sample_tokens_without_shuffle(spark, sample_data, encoded_length):
    source, expected = sample_data / "sf0.01", []
    for row in read_rows(source, "documents"):
        n_tokens = encoded_length(row["text"])
        expected.append(
            (row["doc_id"], len(row["text"].encode()), n_tokens, n_tokens > 512)
        )
    result = document_token_counts(spark, str(source))
    assert collect_tuples(result) == expected
    assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()
