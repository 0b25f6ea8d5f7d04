import tracemalloc

import numpy as np
import pyarrow as pa

from meteoloom.llm import bpe
from meteoloom.llm.transducer import compile_lexicon
from meteoloom.llm.words import split_words


def test_a_word_hashes_the_same_wherever_it_stands():
    long = "x" * 300_000
    hashes = split_words(pa.array(["word other " * 40_000, f"{long} word {long} other", None, "Word"])).hashes()
    word, other, alone = split_words(pa.array([f"word other {long}"])).hashes()
    assert (hashes[:80_000].reshape(-1, 2) == [word, other]).all()
    assert hashes[80_000:].tolist() == [alone, word, alone, other, word]


def test_hashing_needs_little_room_for_long_texts():
    words = split_words(pa.array([("x" * 63 + " ") * 65_536]))
    tracemalloc.start()
    hashes = words.hashes()
    kept, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(np.unique(hashes)) == 1
    assert kept < 2 << 20 and most < 16 << 20  # for 4 MB of text


def test_counting_words_needs_little_room():
    batch = pa.record_batch({"text": ["some words of a text, " * 1_000] * 400})
    tracemalloc.start()
    counts = [part.column("n").to_pylist() for part in bpe.count_words(iter([batch]), bpe.closing_marks([]))]
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(map(sum, counts)) == 6 * 400_000
    assert most < 160 << 20  # for 8.8 MB of text


def test_compiling_a_lexicon_needs_little_room(tmp_path):
    words = sorted(b"%x" % (number * 7_919 ** 2) for number in range(20_000))
    tracemalloc.start()
    compile_lexicon(words, tmp_path / "lexicon")
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 16 << 20
