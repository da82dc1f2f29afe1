"""Token alignment: fragments join in any order, and whole documents equal a walk along both tokenizers' tokens."""

from __future__ import annotations

import os
import random
from collections import Counter
from functools import reduce
from hashlib import sha256

import numpy as np
import pytest

from feedkit.llm import alignment
from feedkit.llm.alignment import Fragment, Tokens


def walk(a: list[tuple[int, int]], b: list[tuple[int, int]]) -> tuple[list[str], list[tuple[int, int]]]:
    """Groups and links of two lists of (id, length), by one step at a time."""
    groups, links, i, j = [], [], 0, 0
    ends = [a[0][1], b[0][1]] if a else []
    open_ = [[a[0][0]], [b[0][0]]] if a else []
    while a:
        links.append((a[i][0], b[j][0]))
        both = ends[0] == ends[1]
        if both:
            groups.append("|".join(",".join(map(str, side)) for side in open_))
            open_ = [[], []]
            if i + 1 == len(a):
                break
        steps = (True, True) if both else (ends[0] < ends[1], ends[0] > ends[1])
        i, j = i + steps[0], j + steps[1]
        for k, (side, at) in enumerate(((a, i), (b, j))):
            if steps[k]:
                ends[k] += side[at][1]
                open_[k].append(side[at][0])
    return groups, links


def test_fragments_join_in_any_order():
    rng = random.Random(1)
    for _ in range(200):
        size = rng.randint(1, 40)
        sides = []
        for _ in range(2):
            ends = sorted({*rng.sample(range(1, size + 1), rng.randint(0, size)), size})
            sides.append(Tokens(np.array([rng.randint(0, 9) for _ in ends]), np.array(ends)))
        # The two sides are cut at different places.
        cuts = [[0, *sorted(rng.choices(range(size), k=4)), size] for _ in sides]
        parts = [alignment.fragment(*(t.between(c[k], c[k + 1]) for t, c in zip(sides, cuts, strict=True))) for k in range(5)]
        want, links = walk(*([*zip(t.ids.tolist(), np.diff(t.ends, prepend=0).tolist(), strict=True)] for t in sides))
        left = reduce(Fragment.__add__, parts)
        right = reduce(lambda x, y: y + x, parts[::-1])
        middle = parts[0] + ((parts[1] + parts[2]) + (parts[3] + parts[4]))
        for whole in (left, right, middle):
            groups = whole.document()
            assert groups.text == "".join(g + ";" for g in want) and groups.n == len(want)
            assert [(x >> 32, x & (1 << 32) - 1) for x in groups.links.tolist()] == links


def test_documents_equal_the_libraries(odd_documents, prose):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    first, second = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    docs = odd_documents([prose(1, 700), prose(1, 700), "a\n b  c\n\n   ü<s> <|endoftext|>  ", " ", "a▁b", "x" * 500, None, "\t\r\n 12!? "])
    pieces = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(map(second.id_to_piece, range(len(second))))]
    rows, counts = [], Counter()
    for r in docs.collect():
        text = r["text"] or ""
        encoding, b = first.encode(" " + text, add_special_tokens=False), second.encode(text)
        if text and b"".join(pieces[i] for i in b) == (" " + text).encode():
            lengths = alignment._lengths(paths[0])
            groups, links = walk([(i, int(lengths[i])) for i in encoding.ids], [(i, len(pieces[i])) for i in b])
            counts.update(links)
            rows.append((r["doc_id"] or 0, len(encoding.ids), len(b), len(groups), links, sha256(";".join(groups).encode()).hexdigest()))
        else:
            rows.append((r["doc_id"] or 0, 0, 0, 0, [], ""))
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    want = sorted((i, a, b, g, len(ls), digest, sum(counts[x] == most[x[1]] for x in ls), sum(counts[x] for x in ls)) for i, a, b, g, ls, digest in rows)
    for size in (alignment.RANGE, 300):
        found = alignment.align_tokenizers(docs, *paths, size=size).na.fill(0, ["doc_id"]).collect()
        assert sorted(tuple(r) for r in found) == want
    assert alignment.align_tokenizers(docs.limit(0), *paths).count() == 0
