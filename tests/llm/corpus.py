"""Small test corpora. All text here is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": "th he in er an re on at en nd ti es or ing tion".split(),
    "de": "sch ein ich ung ge be ver zu keit lich ü ä tz pf".split(),
    "fi": "kk aa ää ll ssa nen tä ko mi yö va ja pu hi".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "\n\nsame line\nsame line\n \n \nsame line\r\n",
    "İstanbul ẞ ΣΊΣΥΦΟΣ KK no break wide\u0085next \x1c\x1f nul\x00byte",
    "日本語のテキスト、😀👩‍👩‍👧 é ﻿mark ١٢٣ ½",
    "#*$%&|<> 123 456 !!!",
    "it's we'll I'd THEY'RE  two  spaces   \n\n  trailing  ",
    "<|endoftext|>",
    "a b c " * 40,
    "x" * 5000,
]


def prose(seed: int, words: int = 200, lang: str = "en") -> str:
    rng = random.Random(f"{lang}{seed}")
    generated_words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    )
    return "".join(
        word + rng.choice([" "] * 9 + [", ", ". ", ".\n"]) for word in generated_words
    )


def documents(spark, texts, lang="en", source="web"):
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    rows = [
        (doc_id, text, lang, source, text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENTS).coalesce(2)


def write_documents(data_dir, texts) -> str:
    """Write ``texts`` to documents.parquet, with sequential IDs starting at 0, and return the data directory."""
    columns = {
        "doc_id": pa.array(range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    pq.write_table(pa.table(columns), f"{data_dir}/documents.parquet")
    return str(data_dir)


def read_input_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_input_texts(data_dir: str) -> list[str]:
    return [row["text"] for row in read_input_rows(data_dir)]


def collect_sorted(df) -> list:
    return sorted(df.collect(), key=lambda row: row[0])
