"""Aligned tokens against both tokenizers run over whole texts, links counted one by one."""

import os
from collections import Counter
from itertools import accumulate

import pandas as pd
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from plandesk.llm import alignment
from plandesk.llm.vocabularies import token_sizes, vocabulary_file

ODD = [
    None, "", " ", "  ", "a", " a", "a ", "a  b", "a\n b", "a \n  b\n", "x▁y", "<|endoftext|> is text", "é ½ 😀😀 　 x",
    "\x1c a \x85b", "<0x41> <s> </s>", "don't  stop 1234 567", "日本語 テスト", "\t\tx", " " * 500, "it's 's ' s", "a", "a",
]


def aligned(text, first, second, size_a):
    """Ids of both kinds, groups and links of one text, or None."""
    if not text:
        return None
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    pieces = [
        bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
        for i in b
    ]
    if b"".join(pieces) != (" " + text).encode():
        return None
    spans = []
    for ends in (accumulate(size_a[i] for i in a), accumulate(map(len, pieces))):
        ends = [*ends]
        spans.append([*zip([0, *ends], ends)])
    common = sorted({end for _, end in spans[0]} & {end for _, end in spans[1]})
    groups = []
    for low, high in zip([0, *common], common):
        of_a, of_b = ([str(i) for i, (s, e) in zip(ids, kind) if low <= s and e <= high] for ids, kind in zip((a, b), spans))
        groups.append(f"{','.join(of_a)}|{','.join(of_b)}")
    links = [(i, j) for i, (s, e) in zip(a, spans[0]) for j, (t, f) in zip(b, spans[1]) if s < f and t < e]
    return a, b, groups, links


def test_groups_and_link_counts(spark, root):
    path = vocabulary_file("byte_bpe_50k.json")
    first, second = Tokenizer.from_file(path), SentencePieceProcessor(model_file=vocabulary_file("piece_bpe_32k.model"))
    first.encode_special_tokens = True
    given = pd.read_parquet(os.path.join(root, "documents.parquet"))["text"]
    texts = ODD + [text for text in given if len(text) < 1500][:200]
    sizes = token_sizes(path)
    expected = [aligned(text, first, second, sizes) for text in texts]
    holds = Counter(pair for found in expected if found for pair in {*found[3]})
    highest = {}
    for (a, _), n in holds.items():
        highest[a] = max(n, highest.get(a, 0))
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "id long, text string")
    rows = {row.id: row for row in alignment.link_counts(alignment.align(docs.repartition(3))).collect()}
    assert len(rows) == len(texts)
    for i, found in enumerate(expected):
        a, b, groups, links = found or ([], [], [], [])
        row = rows[i]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(a), len(b), len(groups), len(links))
        assert row.groups == ";".join(groups)
        assert row.count_sum == sum(holds[pair] for pair in links)
        assert row.n_best == sum(holds[pair] == highest[pair[0]] for pair in links)


def test_no_rows(spark):
    none = spark.createDataFrame([], "id long, text string")
    assert alignment.link_counts(alignment.align(none)).count() == 0
