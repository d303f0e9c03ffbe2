import os
from pathlib import Path

import pytest


@pytest.fixture(autouse=True)
def few_partitions(settings):
    settings({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture(scope="session")
def stored(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder with the tokenizers")
    return Path(os.environ["TOKENIZER_DIR"])
