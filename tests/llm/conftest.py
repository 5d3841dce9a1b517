import pytest
from sentencepiece import SentencePieceProcessor

from cabclock.llm.piece_model import vocabulary_path
from cabclock.llm.queries import PIECE_MODEL


@pytest.fixture(scope="session")
def model_path() -> str:
    return vocabulary_path(PIECE_MODEL)


@pytest.fixture(scope="session")
def sentencepiece(model_path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_path)
