"""The corpus queries against plain Python over a whole small table, odd rows added."""

import hashlib
import os
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from plandesk.llm import queries


@pytest.fixture(scope="module")
def odd_root(spark, data_dir, tmp_path_factory):
    """The small tables with nulls, empty and repeated rows, ties and unused columns added."""
    root = str(tmp_path_factory.mktemp("odd"))
    source = os.path.join(data_dir, "sf0.01")
    docs = pd.read_parquet(f"{source}/documents.parquet").head(400)
    # Invented credentials and texts, made up for this test.
    texts = [
        None,
        "",
        "12 34 !?",
        "Same text twice",
        "Same text twice",
        'é PASSWORD: "abc123xyz" token=secret:zzzzzzz secret = short',
        "AKIA" + "B" * 16 + " AKIASHORT " + "0f" * 12 + " " + "ab" * 11,
        "key vQ7xT2mZ9pL4kR8sW1nB6yJ3 and thethethethethethethe1 end",
        "word " * 6000,
        "<|endoftext|> is text",
        " " * 3000,
        "½ ²",
    ]
    extra = pd.DataFrame({"doc_id": range(10_001, 10_001 + len(texts)), "text": texts})
    extra["lang"], extra["source"] = None, [None, "src0", None] + ["src10"] * (len(texts) - 3)
    docs = pd.concat([docs, extra], ignore_index=True)
    docs["size"], docs["bucket"], docs["target"] = 1, "x", None
    docs["target"] = docs["target"].astype("string")
    docs.to_parquet(f"{root}/documents.parquet")
    rows = pd.read_parquet(f"{source}/embeddings.parquet")
    vectors = rows["embedding"].tolist()
    vectors[20], vectors[40], vectors[41] = None, vectors[60].copy(), vectors[60].copy()
    vectors[61], vectors[62] = np.full(64, np.nan, "float32"), np.zeros(64, "float32")
    rows["embedding"] = vectors
    rows.to_parquet(f"{root}/embeddings.parquet")
    return root


@pytest.fixture(scope="module")
def docs(odd_root):
    frame = pd.read_parquet(f"{odd_root}/documents.parquet")
    frame["text"] = frame["text"].astype(object).where(frame["text"].notna(), None)
    frame["source"] = frame["source"].astype(object).where(frame["source"].notna(), None)
    return frame.set_index("doc_id")


def result(spark, root, query):
    return query(spark, root).toPandas()


def vectors_of(root):
    rows = pd.read_parquet(f"{root}/embeddings.parquet")
    whole = [v is not None and bool(np.isfinite(v).all()) for v in rows["embedding"]]
    rows = rows[whole]
    return rows["vec_id"].to_numpy(), np.stack(rows["embedding"]).astype(float)


def ranked(ids, scores, own, k):
    order = sorted((-s, i) for i, s in zip(ids.tolist(), scores.tolist()) if i != own)[:k]
    return [(i, -s) for s, i in order]


def test_highest_products(spark, odd_root):
    found = result(spark, odd_root, queries.highest_products)
    ids, vectors = vectors_of(odd_root)
    steps = np.floor(vectors * 64)
    expected = [
        (q, rank, i, s)
        for q, v in zip(ids.tolist(), steps)
        if q % 20 == 0
        for rank, (i, s) in enumerate(ranked(ids, steps @ v, q, 20), 1)
    ]
    assert sorted(found.itertuples(index=False, name=None)) == expected


def test_nearest_embeddings(spark, odd_root):
    found = result(spark, odd_root, queries.nearest_embeddings)
    ids, vectors = vectors_of(odd_root)
    ids, vectors = ids[vectors.any(axis=1)], vectors[vectors.any(axis=1)]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = total = 0
    for q, v in zip(ids.tolist(), vectors):
        if q % 50 == 0:
            scores = vectors @ v
            mine = found[found["query_id"] == q].sort_values("rank")
            assert mine["rank"].tolist() == [1, 2, 3, 4, 5]
            np.testing.assert_allclose(
                mine["score"], [scores[ids == i][0] for i in mine["vec_id"]], atol=1e-12
            )
            hits += len({i for i, _ in ranked(ids, scores, q, 5)} & {*mine["vec_id"]})
            total += 5
    assert hits / total >= 0.9


def test_predicted_languages(spark, odd_root, docs):
    found = result(spark, odd_root, queries.predicted_languages).set_index("doc_id")
    assert len(found) == len(docs)
    assert all(h == (crc32(str(i).encode()) % 4 == 2) for i, h in found["held_out"].items())
    no_letters = [not any(map(str.isalpha, docs["text"][i] or "")) for i in found.index]
    assert ((found["lang_pred"] == "und") == no_letters).all()
    assert found["score"].between(0, 1).all()
    held_out = found[found["held_out"]].join(docs["lang"].dropna(), how="inner")
    assert (held_out["lang_pred"] == held_out["lang"]).mean() > 0.97


BASE = {
    "assign": r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]"""
    r"""|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]+)",
    "hex": r"([0-9a-f]+)",
}
LEAST = {"assign": 6, "access": 20, "hex": 24}


def test_secret_spans(spark, odd_root, docs):
    found = result(spark, odd_root, queries.secret_spans).set_index("doc_id")
    assert len(found) == len(docs)
    for i, row in found.iterrows():
        spans = sorted(
            (m.start(), n, kind, m.end())
            for n, (kind, pattern) in enumerate(BASE.items())
            for m in re.finditer(pattern, docs["text"][i] or "")
            if len(m[1]) >= LEAST[kind]
        )
        listed = [f"{kind}:{start}:{end}" for start, _, kind, end in spans]
        assert row["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        counts = Counter(kind for _, _, kind, _ in spans)
        assert (row["n_assign"], row["n_access"], row["n_hex"]) == tuple(counts[k] for k in BASE)
        assert {*listed} <= {*row["spans"].split(",")} | {""}
    # The random key is found, the repeated syllable is not.
    assert found["spans"][10_008] == "random:4:28"


def test_source_mix(spark, odd_root, docs):
    found = result(spark, odd_root, queries.source_mix).set_index("doc_id")
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in docs["text"].items()}
    assert found["size"].to_dict() == sizes
    by_source = defaultdict(int)
    for i, n in sizes.items():
        by_source[docs["source"][i]] += n
    order = sorted(by_source, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[n % 3] for n, s in enumerate(order)}
    target, full = {}, set()
    while True:
        free = sum(weight[s] for s in order if s not in full)
        rest = sum(by_source.values()) - sum(3 * by_source[s] for s in full)
        target = {s: 3 * by_source[s] if s in full else rest * weight[s] / free for s in order}
        over = {s for s in order if target[s] > 3 * by_source[s]}
        if not over:
            break
        full |= over
    taken = defaultdict(int)
    for i, row in found.iterrows():
        source = docs["source"][i]
        assert row["source_size"] == by_source[source]
        assert row["target"] == pytest.approx(target[source])
        assert row["taken"] <= 3 * row["size"]
        taken[source] += row["taken"]
    for source in order:
        assert taken[source] == pytest.approx(target[source], abs=2)
    again = result(spark, odd_root, queries.source_mix).set_index("doc_id")
    assert again["taken"].to_dict() == found["taken"].to_dict()


def test_balanced_shards(spark, odd_root, docs):
    found = result(spark, odd_root, queries.balanced_shards)
    assert sorted(found["doc_id"]) == sorted(docs.index)
    for _, row in found.iterrows():
        text = (docs["text"][row["doc_id"]] or "").encode()
        assert (row["size"], row["text_crc32"]) == (len(text) + 1, crc32(text))
    shards = found.groupby("shard")
    assert sorted(shards.groups) == [*range(8)]
    assert all(sorted(slots) == [*range(len(slots))] for _, slots in shards["slot"])
    sizes = shards["size"].sum()
    assert sizes.max() - sizes.min() < 2 * found["size"].max()
    same = found.assign(text=[docs["text"][i] for i in found["doc_id"]]).groupby("text")["shard"]
    assert (same.nunique() == 1).all()


def test_packed_sequences(spark, odd_root, docs):
    found = result(spark, odd_root, queries.packed_sequences).sort_values(["doc_id", "piece"])
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, pieces in found.groupby("doc_id"):
        ids = [*tokenizer.encode(docs["text"][i] or "", add_special_tokens=False).ids, 2]
        assert pieces["piece"].tolist() == [*range(len(pieces))]
        assert (pieces["length"].iloc[1:] == 1024).all() and pieces["length"].sum() == len(ids)
        for start, length, crc in pieces[["start", "length", "ids_crc32"]].itertuples(index=False):
            assert crc == crc32(np.array(ids[start : start + length], "<u4").tobytes())
    assert {*found["doc_id"]} == {*docs.index}
    for _, bin_ in found.sort_values("offset").groupby("sequence_id"):
        assert bin_["offset"].tolist() == [0, *bin_["length"].cumsum().tolist()[:-1]]
        assert bin_["length"].sum() <= 1024
    assert found["sequence_id"].nunique() <= 1.01 * found["length"].sum() / 1024 + 1
