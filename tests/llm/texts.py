"""Builders for test documents. All texts, including any credentials in them, are synthetic."""

import random
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = "ka lo mi ren tas ul ve dor shi pa né zü".split()
WORDS = [
    "".join(parts)
    for length in (1, 2, 3)
    for parts in product(SYLLABLES, repeat=length)
]
ZIPF_WEIGHTS = [1 / rank for rank in range(1, len(WORDS) + 1)]

EDGE_CASE_TEXTS = [
    "",
    " ",
    "\n\n",
    "x",
    "  two  spaces\tand a tab \r\nthen a line \x0b\x0c end ",
    "no\N{NO-BREAK SPACE} break\N{EM SPACE} \N{IDEOGRAPHIC SPACE} wide \x85 \x1c  next",
    "it's <|endoftext|> they'll go<|endoftext|>.\n'd 1,234.5 <s> </s> <unk>",
    "漢字かな交じり文 한국어 🙂👩‍👩‍👧 é\N{COMBINING ACUTE ACCENT} ﬁ İ ß \x00 \U0010ffff",
    "#*$%&|<> " * 5 + "\nsame\nsame\n \n \nsame",
    "a" * 1_500,
    " " * 70 + "deep",
]


def generate_text(seed, num_words):
    return " ".join(random.Random(seed).choices(WORDS, ZIPF_WEIGHTS, k=num_words))


def replace_words(text, *positions):
    """Replace the words at the given positions with new synthetic words."""
    return " ".join(
        f"new{i}x{len(positions)}" if i in positions else word
        for i, word in enumerate(text.split())
    )


def documents(spark, texts, **extra_columns):
    """Create a multi-partition DataFrame from a dict of texts by ID, or a list of texts with IDs starting at 0."""
    texts = texts if isinstance(texts, dict) else dict(enumerate(texts))
    columns = {
        "doc_id": pa.array(list(texts), pa.int64()),
        "text": pa.array(list(texts.values()), pa.string()),
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(3)


def ids(spark, doc_ids):
    return spark.createDataFrame(pa.table({"doc_id": pa.array(doc_ids, pa.int64())}))


def collect_by_doc_id(df):
    rows = df.toArrow().to_pylist()
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row["doc_id"]: row for row in rows}


def collect_column_by_doc_id(df, column):
    return {doc_id: row[column] for doc_id, row in collect_by_doc_id(df).items()}


def read_document_texts(data_dir):
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }
