"""Near-duplicate texts and vectors against a comparison of all pairs."""

import math

import numpy as np
import xxhash

from pmforge.llm import components, simhash, vectors
from pmforge.llm.components import connected_components


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (3, 2), (None, 1)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 160)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_golay_words_one_bit_apart_meet():
    rng = np.random.default_rng(0)
    words = rng.integers(0, 1 << 23, 2_000)
    near = simhash.near_codewords(words)
    assert set((near >= 0).sum(1)) == {1, 6}
    for bit in range(23):
        nearest = simhash.near_codewords(words ^ (1 << bit))[:, :1]
        assert (near == nearest).any(1).all()


def test_all_fingerprints_within_three_bits_are_linked(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(-(1 << 63), 1 << 63, 40)
    flipped = [int(b) for b in base]
    for b in base:
        for k in (1, 2, 3, 3, 3, 4, 5):
            mask = sum(1 << int(i) for i in rng.choice(64, k, replace=False))
            flipped.append(int(np.uint64(b.view(np.uint64) ^ np.uint64(mask)).view(np.int64)))
    prints = sorted(set(flipped))
    expected = {
        (a, b) for i, a in enumerate(prints) for b in prints[i + 1 :] if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 3
    }
    found = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"))
    assert {(r.a, r.b) for r in found.collect()} == expected


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_documents_group_and_one_stays(make_documents, odd_texts):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, text, "a"), (3, text, "b"), (8, text + " end", "a"), (9, "two words", "a"), (3, text, "b")]
    rows += [(20 + i, t, "a") for i, t in enumerate(odd_texts)] + [(None, text, "a")]
    documents = make_documents(rows)
    found = simhash.near_duplicates(documents).collect()
    mask = (1 << 64) - 1
    assert sorted(r.fingerprint & mask for r in found) == sorted(plain_fingerprint(t) for _, t, _ in rows)
    groups = {r.doc_id: r.component_id for r in found}
    assert groups[5] == groups[3] == groups[None] == 3
    assert groups[20] == groups[21] == groups[22] == 20
    kept = simhash.one_per_group(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))
    assert simhash.near_duplicates(make_documents([])).count() == 0


def test_near_duplicates_broadcast_nothing_that_grows(make_documents, monkeypatch):
    plans = []

    def planned(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    for module in (components, simhash):
        monkeypatch.setattr(module, "stored", lambda df, purpose, store=module.stored: store(planned(df), purpose))
    text = " ".join(f"word{i}" for i in range(400))
    planned(simhash.one_per_group(make_documents([(1, text, "a"), (2, text + " end", "a"), (3, "two words", "a")])))
    assert any("SortMergeJoin" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)


def test_vectors_link_like_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 64)  # large cells are compared in several blocks
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    rows = [(i, i % 2, (centres[i % 30] + rng.normal(size=16) * 0.12).tolist()) for i in range(900)]
    rows += [(900 + i, 0, rows[0][2]) for i in range(150)]
    odd = [None, [], [0.0] * 16, [math.nan] * 16, [math.inf] + [1.0] * 15, [None] + [1.0] * 15]
    rows += [(2000 + i, 0, v) for i, v in enumerate(odd)] + [(2010, None, rows[0][2]), (2011, 0, [1.0] * 8)]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    found = {r.vec_id: r for r in vectors.near_duplicate_vectors(df).collect()}
    usable = [r for r in rows if r[0] < 2000]
    x = np.array([r[2] for r in usable], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[1] for r in usable])
    near = (x @ x.T >= 0.93) & (label[:, None] == label) & ~np.eye(len(x), dtype=bool)
    links = np.array([found[r[0]].n_links for r in usable])
    assert (links <= near.sum(1)).all() and links.sum() >= 0.95 * near.sum()
    root = smallest_reachable(range(len(x)), np.argwhere(np.triu(near)).tolist())
    same = sum(found[r[0]].component_id == usable[root[i]][0] for i, r in enumerate(usable))
    assert same >= 0.95 * len(x)
    assert all(found[r[0]].n_links == 0 and found[r[0]].kept for r in rows if r[0] >= 2000)
    assert vectors.near_duplicate_vectors(df.limit(0)).count() == 0


def test_cells_come_in_order_of_distance():
    rng = np.random.default_rng(3)
    left, right, x = rng.normal(size=(7, 4)), rng.normal(size=(7, 4)), rng.normal(size=(50, 8))
    distance = ((x[:, None, :4] - left) ** 2).sum(2)[:, :, None] + ((x[:, None, 4:] - right) ** 2).sum(2)[:, None, :]
    expected = distance.reshape(50, -1).argsort(1)
    assert (vectors.MultiIndex(left, right).nearest_cells(x, 12) == expected[:, :12]).all()
