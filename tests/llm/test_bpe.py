import hashlib
import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from greentally.llm import bpe, jobs
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    with_conflicting_columns,
)

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def tokenizer():
    return jobs.load_tokenizer()


def build_reference_encoder(tokenizer):
    tokens = enumerate(tokenizer.tokens.to_pylist())
    ranks = {token: rank for rank, token in tokens if token is not None}
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def expected(tokenizer):
    return build_reference_encoder(tokenizer)


def test_queue_pops_buckets_in_rank_order_across_all_bitmap_levels():
    queue = bpe.RankQueue(300_000)
    queue.push(np.array([299_999, 64, 4096, 63, 64]), np.array([1, 9, 3, 4, 2]))
    assert queue.pop()[0] == 63
    queue.push(np.array([0]), np.array([7]))
    popped = [queue.pop() for _ in range(4)]
    assert [(rank, list(positions)) for rank, positions in popped] == [
        (0, [7]),
        (64, [2, 9]),
        (4096, [3]),
        (299_999, [1]),
    ]
    assert not queue


@settings(max_examples=60, deadline=None, derandomize=True)
@given(st.lists(st.text(st.sampled_from("ab the'sd 1\n\t\x1c\x85 é漢🙂.")), min_size=1))
def test_token_ids_match_tiktoken(tokenizer, expected, texts):
    assert tokenizer.encode_block(pa.array(texts)).to_pylist() == list(
        map(expected, texts)
    )


@pytest.mark.parametrize("seed", range(12))
def test_merges_match_tiktoken_for_arbitrary_rank_order(seed):
    """With random ranks, a merge often creates a lower-ranked pair, unlike a trained vocabulary."""
    rng = random.Random(seed)
    candidates = [
        bytes(token)
        for n in (2, 3, 4, 5)
        for token in itertools.product(b"ab", repeat=n)
    ]
    tokenizer = bpe.Tokenizer(
        BYTE_VOCAB | dict(zip(rng.sample(candidates, 40), itertools.count(256)))
    )
    texts = ["".join(rng.choices("aaabb ", k=rng.randrange(80))) for _ in range(150)]
    texts += ["a" * 37, "ab" * 29, "aab" * 20]
    expected_ids = list(map(build_reference_encoder(tokenizer), texts))
    assert tokenizer.encode_block(pa.array(texts)).to_pylist() == expected_ids


def test_pre_tokenization_matches_tiktoken_for_every_code_point():
    """`a` and `1` merge with any byte here, so the token IDs reveal pre-token boundaries."""
    pairs = [prefix + bytes([byte]) for prefix in (b"a", b"1") for byte in range(256)]
    tokenizer = bpe.Tokenizer(BYTE_VOCAB | dict(zip(pairs, itertools.count(256))))
    code_points = [*range(0xD800), *range(0xE000, 0x40000), *range(0xE0000, 0xE1000)]
    probes = [f"a{chr(code_point)}\n1{chr(code_point)}\n" for code_point in code_points]
    texts = ["".join(probes[start : start + 64]) for start in range(0, len(probes), 64)]
    actual = tokenizer.encode_block(pa.array(texts)).to_pylist()
    encode = build_reference_encoder(tokenizer)
    assert [
        hex(ord(text[1])) for text, ids in zip(texts, actual) if ids != encode(text)
    ] == []


def test_very_long_pre_tokens(tokenizer, expected):
    texts = [
        "".join(random.Random(1).choices("etaoinsh", k=30_000)),
        " " * 9_001,
        "<|endoftext|>",
    ]
    assert tokenizer.encode_block(pa.array(texts)).to_pylist() == list(
        map(expected, texts)
    )


def test_edge_case_and_duplicate_texts_round_trip(spark, tokenizer):
    texts = EDGE_CASE_TEXTS * 2
    docs = with_conflicting_columns(documents(spark, texts))
    rows = collect_by_id(
        docs.withColumn("again", tokenizer.decode(tokenizer.encode("text")))
    )
    assert [rows[n].again.decode() for n in range(len(texts))] == [
        text or "" for text in texts
    ]
    assert documents(spark, []).select(tokenizer.encode("text")).collect() == []


def test_unknown_and_null_ids_decode_to_null(spark):
    id_lists = [[104, 105], [], None, [104, None], [-1], [256]]
    df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>").coalesce(
        1
    )
    decoded = df.select(bpe.Tokenizer(BYTE_VOCAB).decode("ids")).collect()
    assert [row[0] for row in decoded] == [b"hi", b"", None, None, None, None]


def test_vocabulary_must_contain_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Tokenizer({b"a": 0})


def test_token_digests_match_reference_on_sample_documents(spark, sample_dir, expected):
    digests = collect_by_id(jobs.token_digests(spark, sample_dir))
    for doc in jobs.read_corpus_table(spark, sample_dir).collect():
        ids = expected(doc.text)
        assert digests[doc.doc_id][1:] == (
            len(ids),
            hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            hashlib.sha256(doc.text.encode()).hexdigest(),
        )
