import random
import re

import pytest
import xxhash

from starforge.llm import repeats, simhash


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


def test_groups_match_comparing_all_pairs(odd_docs):
    rows = odd_docs.where("doc_id IS NOT NULL").collect()
    values = {(r["doc_id"], r["text"]): plain_fingerprint(r["text"]) for r in rows}
    pairs = [(a[0], b[0]) for a, x in values.items() for b, y in values.items() if (x ^ y).bit_count() <= 3]
    expected = groups(pairs, {r["doc_id"] for r in rows})
    found = simhash.near_duplicate_groups(odd_docs).where("doc_id IS NOT NULL").collect()
    assert len(found) == len(rows)
    assert {(r["doc_id"], r["fingerprint"] % 2 ** 64) for r in found} == {(i, f) for (i, _), f in values.items()}
    assert all(r["component_id"] == expected[r["doc_id"]] for r in found)


@pytest.mark.parametrize("max_bits", [0, 1, 3, 5])
def test_close_pairs_are_all_found(spark, max_bits):
    rng = random.Random(max_bits)
    codes = {0, 2 ** 64 - 1}
    while len(codes) < 300:
        code = rng.choice(sorted(codes)) if rng.random() < 0.8 else rng.getrandbits(64)
        for _ in range(rng.randint(0, 6)):
            code ^= 1 << rng.randrange(64)
        codes.add(code)
    signed = [c - 2 ** 64 if c >= 2 ** 63 else c for c in codes]
    found = simhash.close_pairs(spark.createDataFrame([(c,) for c in signed], "fingerprint long"), max_bits)
    pairs = {frozenset((r["src"], r["dst"])) for r in found.collect()}
    expected = {frozenset((a, b)) for a in signed for b in signed
                if a != b and ((a ^ b) % 2 ** 64).bit_count() <= max_bits}
    assert pairs == expected


def test_one_document_of_each_group_stays(odd_docs, no_docs):
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    found = [r["doc_id"] for r in kept.collect()]
    components = {r["component_id"] for r in simhash.near_duplicate_groups(odd_docs).collect()} - {None}
    assert sorted(i for i in found if i is not None) == sorted(components)
    assert found.count(None) == 2
    assert simhash.drop_near_duplicates(no_docs).count() == 0


def plain_removal(docs, length):
    """{id, text: mask of removed bytes} by looking at every string."""
    first = {}
    for i, data in docs:
        for s in range(len(data) - length + 1):
            key = data[s:s + length]
            first[key] = min(i, first.get(key, i))
    out = {}
    for i, data in docs:
        mask = [False] * len(data)
        for s in range(len(data) - length + 1):
            if first[data[s:s + length]] < i:
                mask[s:s + length] = [True] * length
        out[i, data] = mask
    return out


@pytest.mark.parametrize("crowded, block_bytes", [(64, 4 << 20), (1, 5_000), (3, 40_000)])
def test_repeats_match_comparing_every_string(odd_docs, monkeypatch, crowded, block_bytes):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    monkeypatch.setattr(repeats, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(repeats, "RANGE_BYTES", block_bytes)
    docs = odd_docs.where("doc_id IS NULL OR doc_id != 69")
    data = [(r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()]
    expected = plain_removal([d for d in data if d[0] is not None], 50)
    found = repeats.remove_repeats(docs, keep=["doc_id", "text"]).collect()
    assert len(found) == len(data)
    for r in found:
        text = (r["row"]["text"] or "").encode()
        mask = expected.get((r["id"], text), [False] * len(text))
        assert bytes(r["kept"]) == bytes(b for b, gone in zip(text, mask) if not gone)
        spans = [i for a, b in zip(r["starts"], r["ends"]) for i in range(a, b)]
        assert spans == [i for i, gone in enumerate(mask) if gone]


def test_texts_without_repeats_keep_all_columns(odd_docs, no_docs):
    cleaned = repeats.without_repeats(odd_docs)
    assert cleaned.columns == odd_docs.columns
    before = {(r["doc_id"], r["block"]): r for r in odd_docs.collect()}
    changed = 0
    for r in cleaned.collect():
        was = before[r["doc_id"], r["block"]]
        changed += r["text"] != was["text"]
        assert r == was or (len(r["text"]) == r["n_chars"] < len(was["text"]))
    assert changed
    assert repeats.without_repeats(no_docs).count() == 0


def test_cuts_keep_other_characters_whole(spark):
    # Made-up texts, one with replacement characters; "é" and "è" share their first byte, "é" and "ĩ" their last.
    passage = "a passage of more than fifty bytes that two of the texts hold"
    texts = [f"é{passage}é", f"\ufffd one ĩ{passage}è two \ufffd"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in repeats.without_repeats(docs).collect()}
    assert found == {0: texts[0], 1: "\ufffd one  two \ufffd"}


def test_length_must_leave_room_for_an_anchor(no_docs):
    with pytest.raises(ValueError):
        repeats.remove_repeats(no_docs, length=16)
