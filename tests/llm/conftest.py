import os

import pytest


@pytest.fixture(scope="session")
def tokenizers() -> str:
    """Folder of the public tokenizer files."""
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def texts(spark):
    """Rows with odd texts (made up for the tests) and columns named like results."""
    values = ["", None, " ", "one", "two words", "Tabs\tand  double  spaces \n\n x ", "don't <|endoftext|> 's", "😀 é é \x00\x1c!",
              "word " * 30_000, "one", "one", "x" * 5_000, "1234 5678 90"]
    rows = [(i if i != 6 else None, text, "en", i) for i, text in enumerate(values)] + [(3, "one", "en", 3)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, start long")
