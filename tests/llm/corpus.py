"""Small corpora and brute-force reference implementations for tests. All texts are synthetic."""

import random
import re
import string
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id

# Column names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = """base bit block candidacy copy counts hits identity key kept node Plan rank row set_id size slice
    source_size spans stripe text_key""".split()

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_random_text(seed, num_words: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioubcdfglmnprst", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def apply_random_edits(text: str, seed, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = make_random_text(rng.random(), 1)
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "one"),
    (-5, "ÉTÉ à 🎲\xa0dés é İ\x1c\x85x\x00y"),
    (6, make_random_text("twice")),
    (6, make_random_text("twice")),
    (7, make_random_text("one of two")),
    (7, make_random_text("two of two")),
    (None, make_random_text("nameless")),
    (None, make_random_text("also nameless")),
    (None, None),
    (2**63 - 1, make_random_text("long", 60_000)),
    (-(2**63), "x" * 20_000),
]


def make_docs_df(spark, rows, add_conflicts: bool = True):
    """Build a DataFrame from (doc_id, text[, source]) rows, adding ``CONFLICTING_COLUMNS`` by default."""
    ids, texts, sources = (
        zip(*((*row, None)[:3] for row in rows)) if rows else ((), (), ())
    )
    columns = {
        "text": texts,
        "source": sources,
        **{name: [name] * len(rows) for name in CONFLICTING_COLUMNS if add_conflicts},
    }
    arrays = {name: pa.array(values, pa.string()) for name, values in columns.items()}
    return spark.createDataFrame(
        pa.table({"doc_id": pa.array(ids, pa.int64()), **arrays})
    ).coalesce(3)


def read_table(data_dir: str, name: str = "documents") -> pa.Table:
    return pq.read_table(Path(data_dir) / f"{name}.parquet")


def read_texts(data_dir: str) -> list[tuple[int, str]]:
    return [(row["doc_id"], row["text"]) for row in read_table(data_dir).to_pylist()]


def to_multiset(rows) -> Counter:
    return Counter(map(tuple, rows))


def max_partition_size(df) -> int:
    """Return the row count of the largest partition. Collects all columns so that no join is optimized away."""
    return max(
        Counter(
            df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
        ).values()
    )


def assert_docs_retained(result, docs, expected_rows) -> None:
    """Assert that ``result`` has exactly the expected (doc_id, text) rows and preserves the columns of ``docs``."""
    assert result.dtypes == docs.dtypes
    actual_rows = result.collect()
    assert to_multiset(row[:2] for row in actual_rows) == to_multiset(
        row[:2] for row in expected_rows
    )
    assert all(list(row[3:]) == CONFLICTING_COLUMNS for row in actual_rows)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text: str | None) -> list[str]:
    return words((text or "").translate(_ASCII_LOWERCASE_TABLE))


def shingles(text: str | None) -> frozenset:
    tokens = lowercase_words(text)
    return frozenset(
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    )


def are_similar(left: frozenset, right: frozenset) -> bool:
    return bool(left) and 100 * len(left & right) >= 80 * len(left | right)
