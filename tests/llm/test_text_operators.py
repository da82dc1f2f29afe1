"""Operators with one right result, against brute force over whole texts."""

from __future__ import annotations

import base64
import os
import random
import re
from hashlib import sha256

import numpy as np
import pytest

from feedkit.llm import bpe, fuzzy_passages, line_rules, near_duplicates, packing, repeated_bytes
from feedkit.llm.arrays import word_hashes

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def copies(prose):
    """Texts with exact copies, near copies, shared passages and single texts."""
    base, passage = prose(1, 300), prose(2, 80)
    words = base.split(" ")
    near = [" ".join(w if i % 97 != k else "changed" for i, w in enumerate(words)) for k in range(12)]
    return [base, base, *near, prose(3, 200), prose(4, 100) + " " + passage + " " + prose(5, 100), prose(6, 50) + " " + passage, prose(7, 3), prose(7, 3), "and " * 300]


def rows_by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_near_duplicates_equal_all_pairs(odd_documents, copies):
    docs = odd_documents(copies)
    found = near_duplicates.near_duplicates(docs, shingle=4).collect()
    assert len(found) == docs.count()
    sets = {}
    for r in docs.where("doc_id is not null").collect():
        w = WORD.findall((r["text"] or "").lower().encode())
        sets[r["doc_id"]] = {tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    for r in found:
        if r["doc_id"] is None:
            assert r["component_id"] is None and r["kept"]
        else:
            assert (r["n_shingles"], r["component_id"], r["kept"]) == (len(sets[r["doc_id"]]), group[r["doc_id"]], group[r["doc_id"]] == r["doc_id"])


def test_longest_previous_factors_equal_all_pairs():
    rng = random.Random(8)
    rows = [bytes(rng.choices([0, 7], k=6)) for _ in range(60)]

    def shared(a: bytes, b: bytes) -> int:
        return next((i for i, (x, y) in enumerate(zip(a, b, strict=True)) if x != y), len(a))

    want = [max((shared(a, b) for b in rows[:i]), default=0) for i, a in enumerate(rows)]
    suffixes = np.frombuffer(b"".join(r + b"\x01" for r in rows), np.uint8).reshape(len(rows), 7)
    assert repeated_bytes.longest_previous_factors(suffixes).tolist() == want


def test_repeated_bytes_equal_a_scan_of_all_windows(odd_documents, copies):
    docs = odd_documents(copies)
    found = rows_by_id(repeated_bytes.remove_repeats(docs, size=100).where("doc_id is not null"))
    seen: set[bytes] = set()
    for i, text in sorted({(r["doc_id"], r["text"] or "") for r in docs.where("doc_id is not null").collect()}):
        data = text.encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            window = data[k : k + 100]
            if window in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(window)
        assert found[i]["kept"] == bytes(b for b, g in zip(data, gone, strict=True) if not g)
        assert len(found[i]["spans"]) == len(re.findall(rb"\x01+", bytes(gone)))


def test_passages_are_found_in_later_copies_only(odd_documents, copies):
    docs = odd_documents(copies)
    found = fuzzy_passages.repeated_passages(docs)
    held = {r["doc_id"] for r in found.collect()}
    # 11 is an exact copy of 10, 12 to 23 are near copies, and 26 repeats a passage of 25.
    assert held == {*range(11, 24), 26}
    rest = rows_by_id(fuzzy_passages.without_passages(docs, found))
    assert rest[10]["text"] == copies[0] and rest[24]["text"] == copies[14]
    assert copies[16].startswith(rest[26]["text"][:100]) and len(rest[26]["text"].split()) <= 52
    assert fuzzy_passages.repeated_passages(docs.limit(0)).count() == 0


def test_passages_made_of_common_phrases_are_found(odd_documents, prose):
    whole = prose(900, 60).split()
    # The phrases overlap, so every six words in a row have occurred before the whole passage does.
    phrases = [f"{prose(i, 30)} {' '.join(whole[11 * i : 11 * i + 17])} {prose(i + 50, 30)}" for i in range(5)]
    copies = [f"{prose(i, 40)} {' '.join(whole)} {prose(i + 50, 40)}" for i in (200, 300)]
    found = rows_by_id(fuzzy_passages.repeated_passages(odd_documents(phrases + copies)))
    assert set(found) == {16} and found[16]["n_words"] >= 60 and 15 in found[16]["sources"]


def test_passages_with_changed_words_are_found(odd_documents, prose):
    texts = []
    for i in range(60):
        words, rng = prose(i, 60).split(), random.Random(i)
        texts.append(f"{prose(i + 100, 80)} {' '.join(words)} {prose(i + 200, 80)}")
        for k in rng.sample(range(60), 3):
            words[k] = f"changed{k}"
        texts.append(f"{prose(i + 300, 80)} {' '.join(words)} {prose(i + 400, 80)}")
    held = {r["doc_id"] for r in fuzzy_passages.repeated_passages(odd_documents(texts)).collect()}
    assert len(held) >= 57 and all(i % 2 for i in held)


def test_passages_of_long_words_are_cut_between_words(odd_documents, prose):
    # A passage goes on beyond the bytes that are looked at around its chain of seeds.
    long = [" ".join(f"{'é' * (20 + (i + k) % 9)}{w}" for k, w in enumerate(prose(i, 90).split())) for i in range(20)]
    texts = [*long, *(f"{prose(i + 50, 40)} {t} {prose(i + 100, 40)}" for i, t in enumerate(long))]
    spans = fuzzy_passages.repeated_passages(odd_documents(texts)).collect()
    assert {r["doc_id"] for r in spans} == set(range(30, 50))
    for r in spans:
        whole = b" " + texts[r["doc_id"] - 10].encode() + b" "
        assert not whole[r["start"] : r["start"] + 1].strip() and not whole[r["end"] + 1 : r["end"] + 2].strip()


def test_columns_may_have_any_name(spark):
    docs = spark.createDataFrame([(1, "one two three", 5, "a")], "doc_id long, text string, cuts int, row string")
    spans = spark.createDataFrame([(1, 4, 8)], "doc_id long, start int, end int")
    assert [tuple(r) for r in fuzzy_passages.without_passages(docs, spans).collect()] == [(1, "one three", 5, "a")]


def test_words_whose_power_sums_cancel_out_stay_apart(tokenizers):
    # A Thue-Morse word and its complement have equal sums of powers modulo 2^64.
    word = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    texts = [word, word.translate(str.maketrans("ab", "ba"))]
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    assert [bpe.decode(ids, path).decode() for ids in bpe.encoded(texts, path)] == texts
    assert len(set(word_hashes([t.encode() for t in texts])[0].tolist())) == 2


def test_line_rules_reject_what_frequent_lines_leave_empty(odd_documents, prose):
    menu = prose(50, 30)
    found = rows_by_id(line_rules.judge_lines(odd_documents([*(menu + f"\n{prose(i, 4)}" for i in range(12)), menu + "\n" + prose(99, 200), "so it goes on and " * 20, prose(98, 60)]), host="source"))
    assert not any(found[i]["kept"] or found[i]["base_failed"] for i in range(10, 22))
    assert found[22]["kept"] and found[24]["kept"]
    assert found[23]["base_failed"] and found[23]["n_repeat_words"] == 100
    assert found[1]["n_words"] == found[3]["n_words"] == 0 and not found[1]["kept"]


def test_lines_of_many_texts_are_frequent_in_large_hosts_too(odd_documents, prose):
    notice = " ".join(prose(50, 30).split())
    docs = odd_documents([f"{notice}\n{prose(i, 4)}" for i in range(12)] + [prose(i, 20) for i in range(100, 400)])
    found = rows_by_id(line_rules.judge_lines(docs, host="source", many=12))
    assert not any(found[i]["kept"] for i in range(10, 22))
    assert all(found[i]["kept"] for i in range(22, 322))
    assert found[10]["rest"] == prose(0, 4) and found[22]["rest"] == prose(100, 20)


@pytest.fixture(scope="module")
def tokenizers() -> str:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


ODD_TEXTS = ["I'll we've 'tis x's't 'S !'s\n\n  x\n y \t", "a" * 3000, "\x1c a\x85b　c 12³½", "don't'll\x00\x00 \x00a", "'", " 're 'lll", "😀😀 🏽a", "  "]


def test_ids_equal_the_libraries_and_decode_to_the_text(odd_documents, prose, tokenizers):
    import tiktoken
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken")
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    known = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    docs = odd_documents([*ODD_TEXTS, prose(1, 400)])
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for r in bpe.encode_documents(docs, path).collect():
        assert r["ids"] == known.encode_ordinary(texts[r["doc_id"]])
        assert bytes(r["decoded"]) == texts[r["doc_id"]].encode()
    for r in bpe.token_digests(docs, path).where("doc_id = 18").collect():
        assert r["decoded_sha256"] == sha256(texts[18].encode()).hexdigest()
    listed = os.path.join(tokenizers, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(listed)
    tokenizer.encode_special_tokens = True
    for text, ids in zip(ODD_TEXTS, bpe.encoded(ODD_TEXTS, listed), strict=True):
        assert tokenizer.encode(text, add_special_tokens=False).ids == ids.tolist()


def test_sequences_are_gapless_and_near_the_bound(spark):
    rng = random.Random(3)
    lengths = [rng.choice([rng.randint(1, 100), 60, 100]) for _ in range(3000)]
    pieces = spark.createDataFrame([(i, n, "x") for i, n in enumerate(lengths)], "doc_id long, length int, offset string")
    packed = packing.pack(pieces, capacity=100, partition_pieces=400).collect()
    assert len(packed) == len(lengths)
    sequences: dict[int, list] = {}
    for r in packed:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 100
    import numpy as np

    assert len(sequences) <= packing.lower_bound(np.array(lengths), 100) + 8
    assert packing.pack(pieces.limit(0)).count() == 0
