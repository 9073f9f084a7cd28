import random

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from newsloom.llm.words import WordCache
from tests.llm.support import EDGE_CASE_TEXTS, prose


@pytest.mark.parametrize("room", [100, 5000, 1 << 20])
def test_cache_returns_correct_values_and_respects_size_limit(room):
    rng = random.Random(3)
    cache = WordCache(pa.large_string(), room)
    cache_misses = []

    def reverse(words):
        cache_misses.extend(words.to_pylist())
        return pc.utf8_reverse(words)

    for batch in (
        [],
        EDGE_CASE_TEXTS[1:],
        *(prose(rng, rng.randrange(40)) for _ in range(200)),
        EDGE_CASE_TEXTS[1:],
    ):
        words = list(dict.fromkeys(batch))
        assert cache.values(pa.array(words, pa.string()), reverse).to_pylist() == [
            word[::-1] for word in words
        ]
        assert cache.known.nbytes <= room
    assert (len(cache_misses) == len(set(cache_misses))) == (room == 1 << 20)
