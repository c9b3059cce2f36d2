import random
import tempfile

import pytest

SCHEMA = "id string, doc_id bigint, text string, lang string, source string, n_chars bigint, label string, size int"


@pytest.fixture()
def documents(spark):
    """Builds a documents table; its extra columns bear names that operators use themselves."""
    def build(texts, ids=None, langs=None, sources=None):
        ids = range(len(texts)) if ids is None else ids
        rows = [("x", i, t, (langs or ["en"] * len(texts))[k], (sources or ["s"] * len(texts))[k], None, "y", 7)
                for k, (i, t) in enumerate(zip(ids, texts))]
        return spark.createDataFrame(rows, SCHEMA)
    return build


@pytest.fixture()
def prose():
    """Made-up sentences from a fixed seed; ``syllables`` make the language."""
    def write(seed, words, syllables=("an", "the", "or", "in", "ti", "es", "wh", "on")):
        draw = random.Random(seed)
        return " ".join("".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(words))
    return write


@pytest.fixture()
def scratch_folder():
    return tempfile.mkdtemp(prefix="quarry-llm-")
