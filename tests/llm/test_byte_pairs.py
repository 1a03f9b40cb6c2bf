import base64
import random
from pathlib import Path

import numpy as np
import pytest
import regex
import tiktoken

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted_by_id,
    generate_text,
    make_documents_with_ids,
)
from tests.support import collect_sorted_rows, table
from wattscreen.llm.byte_pairs import (
    SPLIT_PATTERN,
    BytePairCodec,
    split_at_safe_boundaries,
)
from wattscreen.llm.jobs import BYTE_PAIR_RANKS
from wattscreen.llm.tasks import resolve_tokenizer_path


@pytest.fixture(scope="module")
def plain():
    lines = Path(resolve_tokenizer_path(BYTE_PAIR_RANKS)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def generate_random_chars(seed: int, size: int) -> str:
    return "".join(
        random.Random(seed).choices(
            [*"as'tlre19 \n\t.,-é日。  \x1c\x85😀", "  ", "'ll"], k=size
        )
    )


def test_chunking_never_splits_a_regex_match():
    for seed in range(200):
        text = generate_random_chars(seed, 120)
        chunks = list(split_at_safe_boundaries(text, seed % 5))
        assert len(chunks) > 1
        assert [
            match for chunk in chunks for match in regex.findall(SPLIT_PATTERN, chunk)
        ] == regex.findall(SPLIT_PATTERN, text)


@pytest.mark.parametrize("chunk_chars", [3, 20_000])
def test_token_ids_match_unchunked_encoding_and_round_trip(spark, plain, chunk_chars):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_random_chars(seed, 500) for seed in range(20)),
        generate_text(1, 20_000),
    ]
    codec = BytePairCodec(spark, resolve_tokenizer_path(BYTE_PAIR_RANKS), chunk_chars)
    rows = collect_sorted_by_id(
        codec.encode(make_documents(spark, texts)).withColumn(
            "back", codec.decode("token_ids")
        )
    )
    for text, row in zip(texts, rows, strict=True):
        expected = plain.encode_ordinary(text or "")
        assert np.frombuffer(row.token_ids, "<u4").tolist() == expected
        assert (row.n_tokens, row.back) == (len(expected), (text or "").encode())


def test_very_long_character_runs_round_trip(spark):
    texts = ["a" + " " * 1_200_000 + "b", "xy" * 200_000]
    codec = BytePairCodec(spark, resolve_tokenizer_path(BYTE_PAIR_RANKS))
    rows = collect_sorted_by_id(
        codec.encode(make_documents(spark, texts)).select(
            "doc_id", codec.decode("token_ids").alias("back")
        )
    )
    assert [row.back.decode() for row in rows] == texts


def test_handles_partial_characters_and_edge_case_inputs(spark, plain):
    codec = BytePairCodec(spark, resolve_tokenizer_path(BYTE_PAIR_RANKS))
    token_ids_df = table(
        spark,
        "ids binary",
        [(np.array(plain.encode_ordinary("😀")[:1], "<u4").tobytes(),), (None,)],
    )
    assert collect_sorted_rows(token_ids_df.select(codec.decode("ids"))) == [
        (b"",),
        ("😀".encode()[:3],),
    ]
    docs = make_documents_with_ids(spark, [(None, "a"), (1, "a b"), (1, "a b")])
    assert collect_sorted_rows(codec.encode(docs), "doc_id", "n_tokens") == [
        (None, 1),
        (1, 2),
        (1, 2),
    ]
    assert codec.encode(make_documents(spark, [])).count() == 0
