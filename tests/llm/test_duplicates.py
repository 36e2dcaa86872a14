"""Near duplicates, repeated passages, embeddings and components against plain pairwise versions."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import xxhash

from ridepulse.llm import embeddings, repeats, simhash
from ridepulse.llm.components import components


def smallest_reachable(links: dict) -> dict:
    """The smallest node reachable from each node."""
    found = {}
    for start in sorted(links):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += links[node]
    return found


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 200: 200, 201: 200}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark, odd_documents, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", 2)  # several tiles for one pair of counts
    for radius in (3, 12):
        rows = simhash.near_duplicates(odd_documents, radius=radius).collect()
        assert len(rows) == odd_documents.count()
        prints = [plain_fingerprint(r.text) for r in rows]
        assert [r.fingerprint % (1 << 64) for r in rows] == prints
        links = {p: [q for q in set(prints) if (p ^ q).bit_count() <= radius] for p in set(prints)}
        group = smallest_reachable(links)
        least = {}
        for r, p in zip(rows, prints):
            if r.doc_id is not None:
                least[group[p]] = min(r.doc_id, least.get(group[p], r.doc_id))
        assert [r.component_id for r in rows] == [least[group[p]] for p in prints]


def test_one_document_of_each_group_stays(odd_documents):
    kept = simhash.one_of_each(odd_documents)
    assert kept.columns == odd_documents.columns
    ids = Counter(r.doc_id for r in kept.collect())
    assert ids[0] == 1 and ids[12] == 0 and ids[3] == 2 and ids[None] == 1


def plain_repeats(texts: list[str | None], window: int) -> list[tuple[int, int, str]]:
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    rows = []
    for words in split:
        gone = {i + j for i in range(len(words) - window + 1) if seen[tuple(words[i : i + window])] > 1 for j in range(window)}
        rows.append((len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return rows


def test_repeated_passages_match_counting_every_window(odd_documents, monkeypatch):
    for window, group_rows in ((35, 1 << 14), (35, 4), (7, 50)):
        monkeypatch.setattr(repeats, "GROUP_ROWS", group_rows)  # small: crowded prefixes take the longer way
        rows = repeats.remove_repeats(odd_documents, window=window).collect()
        assert [tuple(r.repeats) for r in rows] == plain_repeats([r.text for r in rows], window)
        assert {r.spans for r in rows} == {"kept", None}


def test_repeats_of_an_empty_table(odd_documents):
    assert repeats.remove_repeats(odd_documents.where("false")).count() == 0


def test_embedding_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "TILE_ROWS", 8)
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((20, 16))
    near = [c + 0.1 * rng.standard_normal(16) for c in centres for _ in range(6)]
    vectors = [v.tolist() for v in [*near, *near[:5], 3 * near[0], *rng.standard_normal((50, 16))]]
    vectors += [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in embeddings.link_vectors(table).collect()}
    links = {i: [] for i in range(len(vectors))}
    usable = [i for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all() and any(v)]
    for i in usable:
        for j in usable:
            if i != j and len(vectors[i]) == len(vectors[j]):
                a, b = np.array(vectors[i]), np.array(vectors[j])
                if a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.95:
                    links[i].append(j)
    group = smallest_reachable(links)
    wanted, got = sum(map(len, links.values())), sum(r.n_links for r in found.values())
    assert 0.98 * wanted <= got <= wanted
    assert all(found[i].n_links <= len(links[i]) for i in links)
    assert sum(found[i].component_id == group[i] for i in links) >= 0.98 * len(links)
    assert all(r.kept == (r.component_id == r.vec_id) for r in found.values())


def test_more_vectors_get_finer_buckets():
    few, many = embeddings.tables_for(10_000, 0.95), embeddings.tables_for(10**9, 0.95)
    assert few[0] < many[0] and few[1] < many[1]
