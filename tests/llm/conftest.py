import os

import pytest

from episodic.llm.queries import MODEL


@pytest.fixture(scope="session")
def model_file():
    """The sentencepiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
