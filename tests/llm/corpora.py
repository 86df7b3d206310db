"""Small test corpora and shared test helpers."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Synthetic texts covering nulls, whitespace, Unicode, special tokens, repetition and extreme lengths.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "It's a DOG'S life, isn't it?  We'll see...\n\n  1234567 + 89",
    "cafe\u0301 café İstanbul ΟΔΟΣ ǅ ß ﬁ \u0301alone",
    "no\xa0break \xa0 wide\u3000 \u2003space \x85 next \x1c\x1f end \x00 nul",
    "日本語のテキスト、句読点。 🙂🙃 👩‍👩‍👧 \U0010ffff",
    "a<|endoftext|>b \n\n <|endoftext|> <|startoftext|>c <|ENDOFTEXT|>",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa !!!!!!!!!!!!!!!!!!!!!!! #*$%&|<>",
    "line\nline\nline \n\n\nline\r\nline\r\n",
    "x" * 30_000,
    "one",
]

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "words",
    "score",
    "kept",
    "content",
    "document",
    "ids",
    "block",
    "host",
    "payload",
    "a.b",
    "_salt",
)


def generate_text(seed: int, n_words: int, vocabulary: int = 3000) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = [
        "ba",
        "ke",
        "li",
        "mo",
        "nu",
        "ra",
        "se",
        "ti",
        "vo",
        "wen",
        "dor",
        "shi",
        "pla",
        "gu",
    ]
    word_ids = (int(vocabulary ** rng.random()) + 14 for _ in range(n_words))
    words = [
        "".join(syllables[n // 14**power % 14] for power in range(3) if n >= 14**power)
        for n in word_ids
    ]
    return " ".join(word + rng.choice([""] * 8 + [",", "."]) for word in words)


def documents(spark, texts, ids=None, clashing=True):
    """Build a documents DataFrame, by default with IDs from 0 and extra columns to expose name collisions."""
    doc_ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    columns = {"doc_id": doc_ids, "text": pa.array(texts, pa.string())}
    columns |= {
        name: pa.array([name] * len(texts), pa.string())
        for name in CONFLICTING_COLUMNS
        if clashing
    }
    return spark.createDataFrame(pa.table(columns))


def read_sample_table(data_dir: str, name: str) -> list[dict]:
    """Read a table from the sample dataset as a list of row dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_by_id(df, key="doc_id") -> dict:
    """Collect rows into a dict indexed by the key column, asserting that keys are unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def assert_no_python_udfs(df) -> None:
    """Assert that the physical plan contains no Python, pandas or Arrow operators."""
    assert not re.search(
        "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
    )
