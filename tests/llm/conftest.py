"""Small document tables that several tests share; all of their text is made up for the tests."""

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, rows string, text_id long"


@pytest.fixture(scope="session")
def documents(spark):
    """Build documents from ``{doc_id: text}`` or pairs, with extra columns whose names operators use inside."""

    def build(texts):
        pairs = texts.items() if isinstance(texts, dict) else texts
        rows = [(i, t, None if i is None or i % 3 == 0 else "en", None if i is None or i % 5 == 0 else f"s{i % 2}",
                 None if t is None else len(t), "x", 1) for i, t in pairs]
        return spark.createDataFrame(rows, DOCS).repartition(3)

    return build


@pytest.fixture(scope="session")
def odd_texts():
    return {1: None, 2: "", 3: " \t\n ", 4: "a", 5: "a", 6: "word " * 30_000, 7: "é" * 5_000, 8: "\U0001F600 x\r\ny\x0bz",
            9: "\n\n\n", 10: "one two three", 11: "ONE two  three", 12: "0" * 20_000}
