import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """A function that makes a documents table of (text, source) pairs, with columns that clash with the operators' own names."""

    def make(rows):
        rows = [row if isinstance(row, tuple) else (row, "web") for row in rows]
        data = [(i, text, "en", source, len(text or "")) for i, (text, source) in enumerate(rows)]
        table = spark.createDataFrame(data, SCHEMA).repartition(3)
        extra = "id size kept copy key words good weight spans rank label block anchor start n ranges row mixed mixed_spans mixed_id".split()
        return table.selectExpr("*", *(f"'x' AS {name}" for name in extra))

    return make


@pytest.fixture()
def prose():
    """A function that invents texts of n words from a small vocabulary."""
    rng = random.Random(11)
    letters = "abcdefghiklmnoprstuvw"
    vocabulary = ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(3000)]

    def make(n):
        return " ".join(rng.choices(vocabulary, k=n))

    return make
