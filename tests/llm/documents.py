"""Small document tables for the tests; all texts are made up."""

import random

SCHEMA = "doc_id long, text string, shard string, ledger int"
ODD = [None, "", " \t\n", "a", "a  b\n\n c ", "été là 漢字 🙂 <|endoftext|>", "x" * 5000, "one two three " * 400]


def prose(seed: int, words: int) -> str:
    """Made-up words with spaces, line ends and sentence ends between them."""
    draw = random.Random(seed)
    made = ("".join(draw.choice(("ba", "do", "ki", "ru", "se", "na")) for _ in range(draw.randint(1, 4))) for _ in range(words))
    return "".join(w + draw.choice((" ", " ", " ", ", ", ".\n")) for w in made).strip()


def odd_documents(spark, extra=()):
    """Nulls, empty and long texts, repeated rows, and columns whose names the operators use themselves."""
    texts = [*ODD, *ODD[:3], *extra]
    rows = [(k, t, "own", 7) for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], rows[3]], SCHEMA), [*texts, texts[3], texts[3]]


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
