"""Small test corpora in two artificial languages. All text is synthetic."""

import random

from buycast.operators.frames import create_small_df

SYLLABLES = {
    "aa": "ka ri to mu sen da lo pi na ve".split(),
    "bb": "schö ung ber eit zwi ach pf ü gel orm".split(),
}
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12 345 ?!",
    "\0\u00a0\u2028",
    "\U0001f600 \U0001d49c İı ß 漢字",
    "y" * 300_000,
    "kari tomu " * 40_000,
]
# Names that operators use for their output or intermediate columns.
CLASHING_NAMES = (
    "score",
    "predicted",
    "label",
    "_result",
    "size",
    "offset",
    "target",
    "taken",
    "weight",
    "_lot",
    "_place",
    "row",
    "count",
    "root",
    "digest",
    "_salt",
    "token_ids",
    "a.b",
)


def prose(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    def generate_word(index: int) -> str:
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        return {0: word.capitalize(), 8: f"{word}."}.get(index % 9, word)

    return " ".join(map(generate_word, range(n_words)))


def junk(rng: random.Random, n_words: int) -> str:
    words = prose(rng, n_words).split()
    corrupt_word = rng.choice(
        [lambda w: f"{w}$$$", lambda w: f"{w.upper()}!!", lambda _: words[0]]
    )
    return " ".join(map(corrupt_word, words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"w{rng.getrandbits(40)}"
    return " ".join(words)


def table(spark, texts):
    rows = [(doc_id, text, "aa", "web") for doc_id, text in enumerate(texts)]
    return create_small_df(spark, rows, DOCUMENT_SCHEMA).coalesce(2)


def with_clashing_columns(docs):
    return docs.selectExpr("*", *(f"'mine' AS `{name}`" for name in CLASHING_NAMES))


def column(df, name: str) -> list:
    return [row[name] for row in sorted(df.select("doc_id", name).collect())]
