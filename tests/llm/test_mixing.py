from collections import Counter, defaultdict

from quotecraft.llm.mixing import mix_sources, mixed_texts, source_targets


def test_excess_over_the_epoch_limit_is_shared_by_weight():
    assert source_targets([100, 100, 100], [1, 1, 2], 300, 2) == [75.0, 75.0, 150.0]
    assert source_targets([10, 100, 100], [3, 1, 2], 210, 2) == [20.0, 190 / 3, 380 / 3]
    assert source_targets([], [], 0, 2) == [] and source_targets([0, 5], [1, 1], 7.5, 2) == [0.0, 7.5]


def test_every_source_fills_its_target(odd_docs, odd_rows, no_docs):
    mix = mix_sources(odd_docs, (3, 1, 2), block_words=100)
    sizes, pieces = mix.sizes.collect(), mix.pieces.collect()
    words = {r[0]: len((r[1] or "").encode().split()) for r in odd_rows}
    assert all(r["size"] == words[r.doc_id] for r in sizes) and len(sizes) == len(odd_rows) - 1
    taken, by_source = Counter(), Counter()
    for p in pieces:
        taken[p.doc_id] += p.n_words
        by_source[p.source] += p.n_words
        assert 0 < p.n_words <= 100 and p.first_word + p.n_words <= words[p.doc_id]
    targets = {r.source: r.target for r in sizes}
    assert {s: int(t) for s, t in targets.items() if t} == by_source
    copies = Counter(r[0] for r in odd_rows)
    assert all(n <= 2 * words[d] * copies[d] for d, n in taken.items())
    assert abs(sum(targets.values()) - 1.5 * sum(r["size"] for r in sizes)) < 1e-3
    assert sorted(pieces) == sorted(mix_sources(odd_docs.repartition(3), (3, 1, 2), block_words=100).pieces.collect())
    assert mix_sources(no_docs, (1,)).pieces.count() == 0


def test_every_stretch_of_the_mix_has_the_target_weights(odd_docs):
    slots = defaultdict(set)
    for p in mix_sources(odd_docs, {"s0": 1, "s1": 1, "s2": 2}, share=0.3, block_words=20).pieces.collect():
        slots[p.source].add(p.slot)
    n = sum(map(len, slots.values()))
    for part in range(4):
        shares = {s: sum(part * n // 4 <= x < (part + 1) * n // 4 for x in v) / (n / 4) for s, v in slots.items()}
        assert all(abs(shares[s] - len(slots[s]) / n) < 0.05 for s in shares)


def test_pieces_of_one_epoch_join_to_the_whole_text(odd_docs, odd_rows):
    docs = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    mix = mix_sources(docs, (1,), share=1.0, max_epochs=1, block_words=37)
    parts = defaultdict(list)
    for r in mixed_texts(docs, mix).collect():
        parts[r.doc_id].append((r.first_word, r.text))
    for doc_id, text, *_ in odd_rows:
        if doc_id is not None and (text or "").encode().split():
            joined = " ".join(t for _, t in sorted(parts[doc_id]))
            assert joined.encode().split() == text.encode().split()
