"""Alignment of two tokenizers against walking through the tokens of each text one by one."""

from collections import Counter
from hashlib import sha256

import numpy as np

from tableprep.llm import token_alignment as T
from tableprep.llm.tokenize import read_tokenizer, tokenizer_path

# Made-up texts: odd white space, letters of several bytes, and strings of special tokens.
TEXTS = [
    "The quick brown fox jumps over the lazy dog.\nTwice, unbelievably!",
    "  two  spaces\tand\r\nlines ",
    "naïve 東京 🙂🙂 ñandú",
    "<|endoftext|> <s> </s> <unk> <0x41> ▁x",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa 1234567890",
    "x",
    None,
    "",
    "The quick brown fox jumps over the lazy dog.\nTwice, unbelievably!",
    "=" * 70_000,
]


def _plain(entries, pieces):
    from tokenizers import Tokenizer

    reader = Tokenizer.from_str(entries)
    reader.encode_special_tokens = True
    processor, bytes_b = T._pieces(pieces)
    bytes_a = T._entries(entries)
    found, links = {}, {}
    for doc, text in enumerate(TEXTS):
        a, b = (reader.encode(" " + text, add_special_tokens=False).ids, processor.encode(text)) if text else ([], [])
        if not text or b"".join(bytes_b[i] for i in b) != (" " + text).encode():
            found[doc], links[doc] = (0, 0, 0, 0, ""), Counter()
            continue
        groups, at_a, at_b, j = [[[], []]], 0, 0, 0
        for i in a:
            at_a += len(bytes_a[i])
            groups[-1][0].append(i)
            while j < len(b) and at_b + len(bytes_b[b[j]]) <= at_a:
                at_b += len(bytes_b[b[j]])
                groups[-1][1].append(b[j])
                j += 1
                if at_b == at_a:
                    groups.append([[], []])
            if at_b < at_a and j < len(b) and at_b + len(bytes_b[b[j]]) > at_a:
                continue
        assert groups.pop() == [[], []]
        links[doc] = Counter((x, y) for own, other in groups for x in own for y in other)
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        found[doc] = (len(a), len(b), len(groups), links[doc].total(), sha256(written.encode()).hexdigest())
    count = Counter(pair for own in links.values() for pair in own)
    most = Counter()
    for (x, _), n in count.items():
        most[x] = max(most[x], n)
    return {
        d: (*f[:4], sum(n for p, n in links[d].items() if count[p] == most[p[0]]), sum(n * count[p] for p, n in links[d].items()), f[4])
        for d, f in found.items()
    }


def test_alignment_and_corpus_counts(spark):
    entries = read_tokenizer(tokenizer_path("byte_bpe_50k.json"))
    with open(tokenizer_path("piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int").repartition(3)
    aligned = T.saved(T.aligned(docs, entries, pieces), "aligned")
    expected = _plain(entries, pieces)
    for sent in (0, 5, 1 << 20):
        assert {r.doc_id: tuple(r)[1:] for r in T.corpus_links(aligned, sent).collect()} == expected
    assert T.corpus_links(aligned.limit(0)).count() == 0


def test_large_groups_are_counted_by_distinct_ids():
    random = np.random.default_rng(1)
    a, b = random.integers(0, 5, 200), random.integers(0, 4, 100)
    pairs, times = T.link(a, b, np.array([0, 150, 200]), np.array([0, 90, 100]))
    total = Counter()
    for pair, n in zip(pairs.tolist(), times.tolist(), strict=True):
        total[pair >> 32, pair & 0xFFFFFFFF] += n
    assert total == Counter((x, y) for p, q in ((a[:150], b[:90]), (a[150:], b[90:])) for x in p.tolist() for y in q.tolist())
