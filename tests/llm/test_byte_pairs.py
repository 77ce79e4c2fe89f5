"""Test that BPE encoding matches tiktoken and that decoding restores the exact input."""

import hashlib
import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from coplay.llm.byte_pairs import BUCKET_WIDTHS, Vocabulary, decode, encode
from coplay.llm.queries import load_standard_vocabulary, token_digests
from coplay.llm.splitting import SPLIT_PATTERN, PatternSplitter, StandardSplitter
from coplay.llm.texts import TextBatch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_input_texts,
    collect_sorted,
    prose,
    write_documents,
)

BYTES = [bytes([byte]) for byte in range(256)]
STANDARD_SPLIT = StandardSplitter()


@pytest.fixture(scope="module")
def vocabulary(spark):
    return load_standard_vocabulary(spark)


def reference_token_ids(vocabulary, texts):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return [encoding.encode_ordinary(text or "") for text in texts]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_token_digests_match_tiktoken(spark, vocabulary, small_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *read_input_texts(small_dir),
        prose(0, 200_000),
        "a" * 60_000,
        " " * 20_000,
        *EDGE_CASE_TEXTS,
    ]
    expected = [
        (len(ids), sha256(",".join(map(str, ids))), sha256(text or ""))
        for text, ids in zip(texts, reference_token_ids(vocabulary, texts))
    ]
    assert [
        row[1:]
        for row in collect_sorted(
            token_digests(spark, write_documents(tmp_path, texts))
        )
    ] == expected


def test_mixed_script_encoding_matches_tiktoken(spark, vocabulary):
    rng = random.Random(0)
    ranges = (
        (0, 0x530),
        (0x900, 0x980),
        (0x1680, 0x1682),
        (0x2000, 0x2190),
        (0x3000, 0x3100),
        (0x1F600, 0x1F650),
    )
    characters = [
        chr(codepoint) for start, end in ranges for codepoint in range(start, end)
    ] + list(" \n's1a" * 200)
    texts = ["".join(rng.choices(characters, k=400)) for _ in range(200)]
    rows = collect_sorted(encode(documents(spark, texts), vocabulary))
    assert [row.token_ids for row in rows] == reference_token_ids(vocabulary, texts)


def test_ties_and_shuffled_ranks_match_tiktoken_at_every_bucket_width(spark):
    rng = random.Random(1)
    tokens = sorted({bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(60)})
    rng.shuffle(tokens)
    vocabulary = Vocabulary(BYTES + tokens)
    lengths = [width + offset for width in BUCKET_WIDTHS for offset in (-1, 0, 1)]
    texts = [
        "".join(rng.choices(letters, k=length))
        for length in lengths
        for letters in ("a", "ab", "ab", "aaab")
    ]
    rows = collect_sorted(encode(documents(spark, texts), vocabulary))
    assert [row.token_ids for row in rows] == reference_token_ids(vocabulary, texts)


@settings(deadline=None, derandomize=True, database=None, max_examples=1500)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*"'  \n\u00a0aé1½!😀", *"s t re ve m ll d l S".split()])
        ).map("".join)
    )
)
def test_standard_splitter_matches_pattern_splitter(texts):
    batch = TextBatch([text.encode() for text in ["", *texts]])
    actual, expected = (
        splitter(batch) for splitter in (STANDARD_SPLIT, PatternSplitter(SPLIT_PATTERN))
    )
    assert (actual[0].to_pylist(), actual[1].tolist()) == (
        expected[0].to_pylist(),
        expected[1].tolist(),
    )


def test_character_classes_match_tiktoken():
    all_chars = "".join(
        chr(codepoint)
        for codepoint in range(0x110000)
        if not 0xD800 <= codepoint < 0xE000
    )
    for example, pattern in (("a", r"\p{L}+"), ("1", r"\p{N}+"), (" ", r"\s+")):
        encoding = tiktoken.Encoding(
            "sieve",
            pat_str=pattern,
            mergeable_ranks={b: b[0] for b in BYTES},
            special_tokens={},
        )
        (codepoints,) = (
            STANDARD_SPLIT.kinds == STANDARD_SPLIT.kinds[ord(example)]
        ).nonzero()
        assert codepoints.tolist() == list(
            map(ord, encoding.decode(encoding.encode_ordinary(all_chars)))
        )


def test_merges_do_not_cross_custom_pattern_boundaries(spark):
    vocabulary = Vocabulary([*BYTES, b"23", b"34"], pattern=r"\d{1,2}")
    assert encode(documents(spark, ["1234"]), vocabulary).first().token_ids == [
        ord("1"),
        ord("2"),
        257,
    ]


def test_invalid_token_ids_decode_to_null(spark):
    token_id_lists = [[104, 257], [], None, [None], [-1], [256], [9999], [255]]
    df = spark.createDataFrame(
        enumerate(token_id_lists), "id int, token_ids array<int>"
    )
    decoded_df = decode(df, Vocabulary([*BYTES, None, b"ey"]))
    assert [row.decoded for row in collect_sorted(decoded_df)] == [
        b"hey",
        b"",
        None,
        None,
        None,
        None,
        None,
        b"\xff",
    ]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary(BYTES[1:])
