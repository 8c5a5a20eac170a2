"""Word hashes don't depend on where a word stands."""

import pyarrow as pa

from cinelytics.llm.words import BLANK, BLOCK, split_words


def test_long_words_have_one_hash_everywhere():
    for size in (BLOCK - 1, BLOCK, BLOCK + 1, 3 * BLOCK):
        word = ("abcdefg" * size)[:size]
        words = split_words(pa.array([word, f"x {word}", f" {word} y", f"x  {word}"]), BLANK)
        long = words.hashes[words.ends - words.starts == size]
        assert len(long) == 4 and len(set(long.tolist())) == 1
