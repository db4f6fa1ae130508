import numpy as np

from buycast.llm.character_model import CharacterModel, spelling_grams
from buycast.llm.deobfuscation import Deobfuscator


def test_prunes_normal_word_gaps_early_and_still_merges_split_words(monkeypatch):
    # The words and their split variants are synthetic.
    rng = np.random.default_rng(0)
    words = [
        "".join(rng.choice(list("abcdefghijkl"), 7, replace=False)) for _ in range(150)
    ]
    text = " ".join(rng.choice(words, 20_000))
    grams = np.concatenate(list(spelling_grams(text))).astype(np.int64)
    ngram_counts = [
        np.unique(grams & 2 ** (10 * n) - 1, return_counts=True) for n in range(1, 7)
    ]
    model = CharacterModel(ngram_counts)
    lookup_sizes = []
    original_costs = model.costs
    monkeypatch.setattr(
        model,
        "costs",
        lambda batch: lookup_sizes.append(len(batch)) or original_costs(batch),
    )

    deobfuscator = Deobfuscator(model)
    assert deobfuscator.restore(text) == text
    assert sum(lookup_sizes) < 2 * 20_000
    obfuscated = f"{words[0]} {words[1][:3]} {words[1][3:]} {words[2]}"
    assert deobfuscator.restore(obfuscated) == " ".join(words[:3])

    texts = [
        obfuscated,
        "",
        words[1][:3],
        words[1][3:],
        "a b",
        "c \0d\0",
        "ΟΣ",
        "a 1d!0+",
    ]
    assert deobfuscator.restore_all(texts) == [
        deobfuscator.restore(sample) for sample in texts
    ]
