"""Small corpora made up for the tests, with odd rows among them."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, key string"


def corpus(seed: int = 1, n: int = 60) -> list[tuple]:
    """Made-up texts: copies, near copies, shared passages, null, empty, blank and short ones."""
    pick = random.Random(seed)
    words = [f"{a}{b}" for a in "abcdefgh" for b in ("lo", "ra", "né", "tik", "Um", "so,")]
    texts = [" ".join(pick.choice(words) for _ in range(pick.randrange(8, 120))) for _ in range(n)]
    passage = " ".join(pick.choice(words) for _ in range(30))
    texts[5] = texts[2]
    texts[7] = texts[4] + " end"
    texts[9] = texts[9] + " " + passage + " " + texts[10]
    texts[30] = passage + "\n" + texts[30]
    texts[40:46] = [None, "", " \n\t", "one two", "One two", "日本語 " * 30]
    rows = [(3 * i, t, "en", None if i % 7 == 0 else f"s{i % 3}", len(t or ""), 1, "x")
            for i, t in enumerate(texts)]
    return [*rows, rows[11], rows[12], (None, texts[2], None, "s1", 1, None, None),
            (None, "words of a row without an id", None, None, 1, None, None)]


def frame(spark, rows=None):
    return spark.createDataFrame(corpus() if rows is None else rows, SCHEMA)
