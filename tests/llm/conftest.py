import random

import pytest
from sentencepiece import SentencePieceProcessor

from tracklag.llm.frames import get_tokenizer_path
from tracklag.llm.pieces import SPACE_MARK
from tracklag.llm.queries import PIECE_MODEL


@pytest.fixture(scope="session")
def piece_model() -> str:
    return get_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="session")
def library(piece_model) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=piece_model)


@pytest.fixture(scope="session")
def tangled_texts(library) -> list[str]:
    """Concatenate random vocabulary pieces, often without spaces, to create competing merges."""
    rng = random.Random(1)
    pieces = [library.id_to_piece(i) for i in range(259, library.get_piece_size())]
    pools = [pieces[:n] for n in (50, 500, 5000, None)]
    texts = (
        "".join(rng.choices(rng.choice(pools), k=rng.randrange(40)))
        for _ in range(2000)
    )
    return [text.replace(SPACE_MARK, rng.choice(["", " "])) for text in texts]
