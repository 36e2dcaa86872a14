"""The audit of filters against running every order of them over all documents."""

from __future__ import annotations

import re
from itertools import permutations

from pyspark.sql import functions as F

from ridepulse.llm import filter_audit

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def failed(text: str) -> set[str]:
    words = WORDS.findall(text)
    found = {
        "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text)),
    }
    return {k for k, v in found.items() if v}


def test_every_order_and_step_equals_a_plain_run(spark):
    # Made-up texts that fail different filters, with copies across parts and without ids.
    long, loud = " ".join(f"w{i}" for i in range(120)), "ABC " * 130
    texts = [long, loud, f"{long} $", "short", "", None, " ", "same " * 200, f"{loud}#", long, "short", None]
    rows = [(i, t, "xy"[i % 2]) for i, t in enumerate(texts * 2)] + [(3, "short", "x"), (None, long, "z"), (None, long, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string").withColumn("text", F.coalesce("text", F.lit("")))
    labels = spark.createDataFrame([(i, i % 3 == 0) for i in range(0, 20, 2)], "doc_id long, good boolean")
    counts = filter_audit.failed_sets(docs, filter_audit.text_filters(F.col("text")), copies="E", labels=labels)
    rows = [(i, t or "", p) for i, t, p in rows]
    first = {}
    for i, text, _ in rows:
        if i is not None:
            first[text] = min(first.get(text, i), i)
    judged = [(p, failed(t) | ({"E"} if i is not None and i > first[t] else set()), i in range(0, 20, 6)) for i, t, p in rows]
    wanted, by_filter = {}, {}
    for part in "xyz":
        for order in permutations("ABCDE"):
            left = own = [d for d in judged if d[0] == part]
            for step, f in enumerate(order, 1):
                gone, left = [d for d in left if f in d[1]], [d for d in left if f not in d[1]]
                by_filter[part, f] = by_filter.get((part, f), 0) + len(gone)
                wanted[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in d[1] for d in own) - len(gone), sum(d[1] == {f} for d in own), sum(d[2] for d in gone)
                ]
    found = {tuple(r)[:3]: list(r)[3:] for r in filter_audit.audit_orders(counts, "ABCDE", ["good"]).collect()}
    assert found == {k: [*v, by_filter[k[0], k[1][k[2] - 1]]] for k, v in wanted.items()}


def test_no_documents_give_no_rows_and_one_filter_is_enough(spark):
    counts = spark.createDataFrame([("p", 0, 5), ("p", 1, 2)], "part string, failed int, documents long")
    assert filter_audit.audit_orders(counts.where("documents < 0"), "AB", []).collect() == []
    assert [tuple(r) for r in filter_audit.audit_orders(counts, "A", []).collect()] == [("p", "A", 1, 5, 2, 0, 2, 2)]
