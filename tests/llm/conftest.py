from __future__ import annotations

import random

import pytest


@pytest.fixture
def odd_documents(spark):
    """Made-up documents with copies, near copies, nulls, blanks, repeats and a column named like a result."""
    rng = random.Random(4)
    vocabulary = ["Ae", "bö", "c3", "d-d", "ee", "f,", "g.", "h"]
    base = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(30, 90))) for _ in range(12)]
    texts = [*base, *base[:4], *(b.replace("ee", "xx", 1) for b in base[:4])]
    texts += [f"{base[0]}\n{base[1]}", "a " * 120, "", " \t\n", None, None, "one", "two words here"]
    rows = [(i, t, "kept") for i, t in enumerate(texts)] + [(3, texts[3], "kept"), (None, base[2], None)]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string")
