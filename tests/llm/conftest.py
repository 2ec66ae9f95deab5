import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, row string, block int"


def made_up_texts(count: int, seed: int = 5) -> list[str]:
    """Invented sentences over a small vocabulary, with passages that several texts share."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeghilmnorstuäß") for _ in range(rng.randint(1, 9))) for _ in range(400)]
    shared = [" ".join(rng.choice(words) for _ in range(30)) for _ in range(3)]
    texts = []
    for _ in range(count):
        parts = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 80)))]
        if rng.random() < 0.5:
            parts.insert(rng.randint(0, 1), rng.choice(shared))
        texts.append(rng.choice([" ", "\n", "  "]).join(parts))
    return texts


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Invented documents with NULLs, blanks, repeats, near copies, a long text and clashing extra columns."""
    texts = made_up_texts(60)
    texts += [None, "", " \n\t", "One", "one two", texts[3], texts[3], texts[4] + " tail", texts[5].upper(),
              "ab " * 30_000, "日本語 ▁ é 😀", "x" * 5_000]
    rows = [(i, t, ["en", "de", None][i % 3], ["b", "a", None, "ä"][i % 4], len(t or ""), "f", "r", i)
            for i, t in enumerate(texts)]
    rows += [(3, texts[3], "en", "b", 1, "f", "r", 0), (None, texts[7], "en", "b", 1, "f", "r", 0),
             (None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
