"""Synthetic training samples for the secret scanner, for teams without hand-labelled data.

Real credentials are randomly generated, so random strings match their distribution. Negative samples are
identifiers built from corpus words and programming terms in common naming styles.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from coplay.batches import Columns, map_batches
from coplay.llm.sampling import bounded_sample
from coplay.llm.texts import utf8
from coplay.staging import checkpoint

SAMPLE_COLUMNS = "sample string, is_secret boolean"

# Alphabets for keys and tokens: hexadecimal, base32, base36, base62, and standard and URL-safe base64.
KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
)

# Words commonly used in source code and configuration identifiers.
PROGRAM_WORDS = """
    abstract access account adapter add address application array async attribute authentication backup base batch block
    buffer build by byte cache callback change check child class click client close column command component
    configuration connection content context controller convert count create current custom data default delete
    description development directory display document download dynamic element empty enable entry environment error
    event example exception execute export factory field file filter find first format from function get global group
    handler header http image implementation index information initialize input instance interface international item
    java job json key label language last layout length level library limit line list load local lock log manager map
    max memory message method model module name network next node null number object offset open option output package
    page parameter parse path policy pool position process project property provider public query queue read record
    remove request resource response result row schema search security select server service session set size source
    start state status stream string style system table task test text thread time to type update user utility
    validate value version view width window with worker write zone
""".split()

_PLAIN_WORD = re.compile(r"(?<![A-Za-z0-9+/])[A-Za-z][a-z]+(?![A-Za-z0-9+/])")


def bootstrap_samples(
    docs: DataFrame,
    max_documents: int = 200,
    num_secrets: int = 20_000,
    seed: int = 0,
    text_col: str = "text",
) -> DataFrame:
    """Generate labelled (``sample``, ``is_secret``) rows, deterministically for a given seed.

    The output has ``num_secrets`` random keys, as many identifiers built from ``PROGRAM_WORDS``, and one identifier
    per distinct word in each of up to ``max_documents`` documents. An empty corpus yields only the first two groups.
    """

    def generate_synthetic(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            rngs = [
                random.Random(f"{seed}:{row_id}") for row_id in batch["id"].to_pylist()
            ]
            keys = [
                "".join(rng.choices(rng.choice(KEY_ALPHABETS), k=rng.randint(16, 48)))
                for rng in rngs
            ]
            identifiers = [
                _random_identifier(rng.choice(PROGRAM_WORDS), PROGRAM_WORDS, rng)
                for rng in rngs
            ]
            yield [keys + identifiers, [True] * len(keys) + [False] * len(identifiers)]

    def generate_from_corpus(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for value in batch["text"].to_pylist():
                words, rng = sorted(
                    set(_PLAIN_WORD.findall(value.decode()))
                ), random.Random(b"%d:%b" % (seed, value))
                yield [
                    [_random_identifier(word, words, rng) for word in words],
                    [False] * len(words),
                ]

    sampled_docs = bounded_sample(
        docs.select(utf8(text_col).alias("text")), max_documents, "text", seed
    )
    ids_df = docs.sparkSession.range(num_secrets)
    samples = map_batches(ids_df, SAMPLE_COLUMNS, generate_synthetic).union(
        map_batches(sampled_docs, SAMPLE_COLUMNS, generate_from_corpus)
    )
    # Without a checkpoint, training in the same task would start a second Python worker that lives for the whole job.
    return checkpoint(samples)


def _random_identifier(
    first_word: str, words: Sequence[str], rng: random.Random
) -> str:
    parts = [
        word.lower() for word in (first_word, *rng.choices(words, k=rng.randint(1, 3)))
    ]
    if rng.random() < 0.2:
        parts.insert(
            rng.randint(0, len(parts)),
            str(rng.randrange(10 ** rng.choice((1, 2, 4, 8, 16)))),
        )
    # Examples and templates use a repeated letter, such as "xxxx", as a placeholder for a key.
    if rng.random() < 0.05:
        parts.append(rng.choice(string.ascii_lowercase) * rng.randint(4, 24))
    case_fn = rng.choice((str.lower, str.lower, str.title, str.title, str.upper))
    return rng.choice(("", "", "", "_", "_", "-", "/")).join(map(case_fn, parts))
