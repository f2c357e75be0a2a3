import os

import pytest

from chatpulse.session import build_session

SCHEMA = "doc_id long, text string, lang string, source string, row_id long, words string, `a.b` string"


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "chatpulse-llm-tests", {"spark.sql.shuffle.partitions": "6"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def texts():
    """Texts made up for the tests: plain, empty, odd and very long ones, copies and near copies."""
    words = [f"{a}{b}" for a in ("stone", "river", "cloud", "garden", "winter", "paper") for b in ("", "s", "ly", "ed", "ing")]
    plain = [" ".join(words[(i * 7 + j * (i + 1)) % 30] for j in range(60)) + "." for i in range(24)]
    near = [plain[0].replace(words[i], "changed", 1) for i in range(1, 5)]
    return [*plain, plain[3], f"  {plain[3]}".replace(" ", "\n", 3), *near, None, "", " \t\n", "one", "One", "two words",
            "日本語 😀 ▁ x", "SİYASİ, oldu TATLİ.", "    ", "a\x00b", "$$$ ### %%% &&& " * 20, "long " * 60_000 + "end", "x" * 50_000]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with repeated rows, a missing id, nulls in every column and clashing names."""
    rows = [(i, t, "en" if i % 2 else None, None if i % 3 else "web", 7, "w", None) for i, t in enumerate(texts)]
    rows += [rows[5], rows[5], (None, texts[5], None, None, None, None, None), (None, "no id here", None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
