"""Reading words takes little memory, however many there are."""

import tracemalloc

from ledgerflow.llm.language_id import LanguageModel


def test_many_words_are_read_in_little_memory():
    model = LanguageModel.fit(["the cat sat", "le chat dort"], ["en", "fr"], steps=2)
    words = [f"word{at:012d}".encode() for at in range(10_000)]
    tracemalloc.start()
    found = model.label_positions(words)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    print(f"peak {peak / 1e6:.0f} MB")
    assert (found[:, -1] == 16).all()
    assert peak < 50e6
