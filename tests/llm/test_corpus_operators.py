"""Operators and pipeline stages on small rows built here."""

import random
import re
import string
import textwrap
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from plandesk.llm import kd_sharding, license_scan, near_duplicates, secret_scan, vectors
from plandesk.llm.components import components
from plandesk.llm.exact_topk import top_inner_products
from plandesk.llm.html_text import main_text
from plandesk.llm.packing import OpenBins
from plandesk.llm.vocabularies import vocabulary_file

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def shingles(text):
    words = text.lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def alike(a, b):
    """Probability Jaccard similarity by its definition."""
    a, b = shingles(a), shingles(b)
    p = {k: n / a.total() for k, n in a.items()}
    q = {k: n / b.total() for k, n in b.items()}
    every = {*p, *q}
    return sum(1 / sum(max(p.get(j, 0) / p[i], q.get(j, 0) / q[i]) for j in every) for i in p.keys() & q)


@pytest.fixture(scope="module")
def near_texts():
    """Invented texts: edited copies of one another, equal ones, short, empty and null ones."""
    draw = random.Random(4)
    words = [f"w{i}" for i in range(3000)]
    texts = [None, None, "", "", "one two", "One  two", "one three"]
    for _ in range(12):
        base = draw.choices(words, k=draw.randint(40, 300))
        texts.append(" ".join(base))
        for edits in (0, 1, 2, 4, 8):
            copy = base[:]
            for place in draw.sample(range(len(copy)), edits):
                copy[place] = draw.choice(words)
            texts.append(" ".join(copy))
    return texts


def test_near_duplicate_classes_are_linked_texts(spark, near_texts):
    docs = spark.createDataFrame(list(enumerate(near_texts)), "id long, text string")
    found = {r.id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}
    expected = {i: i for i in found}
    texts = [(i, t) for i, t in enumerate(near_texts) if t is not None]
    for (i, a), (j, b) in combinations(texts, 2):
        if a == b or alike(a, b) >= 0.8:
            old, new = sorted((expected[i], expected[j]))[::-1]
            expected = {k: new if c == old else c for k, c in expected.items()}
    assert found == expected


def test_fine_signatures_keep_short_texts_at_the_threshold(spark):
    # Invented texts of nine shingles, of which a pair shares eight: 0.8 similar.
    draw, n = random.Random(6), 1000
    texts = [[f"w{draw.randrange(10**6)}" for _ in range(13)] for _ in range(n)]
    rows = [(i, " ".join(t), [i]) for i, t in enumerate(texts)]
    rows += [(n + i, " ".join([*t[:12], "other"]), [i]) for i, t in enumerate(texts)]
    assert all(alike(rows[i][1], rows[n + i][1]) > 0.799 for i in range(n))
    docs = spark.createDataFrame(rows, "node long, text string, buckets array<long>")
    fine = near_duplicates.sketch(docs, fine=True).join(docs.select("node", "buckets"), "node")
    members = docs.select(F.col("buckets")[0].alias("bucket"), "node", F.col("node").alias("own"), F.lit(-1).alias("other"))
    pairs = near_duplicates.likely_pairs(members.where(F.col("node") < n), members.where(F.col("node") >= n), fine, 0.8)
    assert pairs.count() >= 0.995 * n


def test_shards_hold_few_sources_though_one_is_null(spark):
    sources = [None, *(f"source{i:02}" for i in range(19))]
    rows = [(20 * i + n, source) for n, source in enumerate(sources) for i in range(50)]
    docs = kd_sharding.with_rank(spark.createDataFrame(rows, "id long, source string"), "source", "rank")
    assert {(r.source, r["rank"]) for r in docs.collect()} == {(s, n) for n, s in enumerate(sources)}
    shards = kd_sharding.shard_by_kd_tree(docs, [F.col("rank")], F.lit(1), F.xxhash64("id"), shards=4)
    held = shards.groupBy("shard").agg(F.countDistinct("rank").alias("n"), F.count("*").alias("rows")).collect()
    assert len(held) == 4 and all(r.n <= 6 and 240 <= r.rows <= 260 for r in held)


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 90), (95, 90), (7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {90: 90, 95: 90, 100: 90}


def test_main_text_of_a_marked_up_page():
    page = """<html><head><title>No</title><style>p{}</style></head><body>
      <header><p>Site name, since long ago.</p></header><nav><ul><li>Home<li>News</ul></nav>
      <div class="cookie-notice"><p>We use cookies, as all do.</p></div>
      <article><header><h1>A &amp; B</h1></header><p>First  para<b>graph</b>,&nbsp;long and punctuated.
      <p>Short.<script>var t = "</p>";</script><!-- <p>hidden</p> --><form><p>Your mail?</p></form></article>
      <aside><p>Read this, too.</p></aside><section id="comments"><p>Nice, very nice.</p></section>
      <footer>&copy; 2020"""
    assert main_text(page) == "A & B First paragraph, long and punctuated. Short."
    assert [main_text(x) for x in (None, "", "<p>", "plain text", "<nav>x</nav>")] == ["", "", "", "plain text", ""]


def test_main_text_in_elements_named_after_the_layout():
    text = "A long paragraph, with marks, that says what there is to say."
    pages = [
        f'<body class="page has-sidebar"><p>{text}</p></body>',
        f'<body class="sidebar"><div class="search widget"><p>{text}</p></div></body>',
        f"<body><form id=aspnetForm><nav>Menu</nav><p>{text}</p></form></body>",
        f'<article><p>{text}</p></article><div class="comments"><p>{text * 3}</p></div>',
    ]
    assert [main_text(page) for page in pages] == [text] * 4
    page = f'<article class="widget"><header class="entry-header"><h1>Title</h1></header><p>{text}</p></article>'
    assert main_text(page) == f"Title {text}"


@pytest.mark.parametrize("around", ["article", "div"])
def test_main_text_keeps_short_blocks_of_the_article(around):
    long = "Words, and more words; then others. " * 11
    items, cells = [f"item {i} without any mark" for i in range(20)], [f"cell{i}" for i in range(95)]
    body = "".join(f"<p>{long}</p>" for _ in range(5)) + "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>"
    body += "<table><tr>" + "".join(f"<td>{x}</td>" for x in cells) + "</tr></table><blockquote>So it is</blockquote>"
    page = f"<body><div><ul><li>Home</li><li>News</li></ul></div><{around}>{body}</{around}></body>"
    assert main_text(page) == " ".join([*[long.strip()] * 5, *items, *cells, "So it is"])


def test_licenses_in_other_spelling_and_layout(spark):
    mit = (license_scan.TEXTS / "MIT.txt").read_text().split("\n\n", 1)[1]
    texts = {
        1: "Copyright (c) 2001 Somebody\n\n" + mit.replace("sublicense", "sub-license").upper(),
        2: "Some words.\n  licensed under the MIT licence\nMore words.",
        3: "This is not licensed under the MIT License.",
        4: None,
        5: "",
    }
    docs = spark.createDataFrame(list(texts.items()), "id long, text string")
    found = license_scan.find_licenses(docs, license_scan.known_licenses(spark)).collect()
    assert {(r.id, r.license, r.whole) for r in found} == {(1, "MIT", True), (2, "MIT", False)}


def test_full_licenses_with_titles_names_and_other_line_breaks(spark):
    # Owners and years are made up.
    def filled(name):
        text = (license_scan.TEXTS / f"{name}.txt").read_text()
        text = text.replace("Copyright (c) <year> <", "Copyright (c) 2001 <").replace("[yyyy]", "2001")
        return text.replace("the University nor", "Some Body Inc. nor").replace("THE REGENTS", "SOME BODY")

    def narrow(text):
        paragraphs = [" ".join(p.split()) for p in text.split("\n\n")]
        return "\n\n".join(p if p.startswith("Copyright") else textwrap.fill(p, 50) for p in paragraphs)

    names = [*license_scan.TITLES]
    rows = [(name, f"{license_scan.TITLES[name][0]}\n\n{filled(name)}") for name in names]
    rows += [(name, filled(name)) for name in names]
    rows += [(name, narrow(filled(name))) for name in ("MIT", "ISC", "BSD-2-Clause", "MPL-2.0", "Unlicense")]
    rows.append((None, filled("MIT").replace("free of charge", "for a fee")))
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "id long, text string")
    found = license_scan.find_licenses(docs, license_scan.known_licenses(spark)).where("whole").collect()
    assert {(r.id, r.license) for r in found} == {(i, name) for i, (name, _) in enumerate(rows) if name}


def test_share_of_random_keys_found_by_alphabet_and_length(spark):
    # Keys are drawn at random for this test.
    draw, lower, digits = random.Random(8), string.ascii_lowercase, string.digits
    alphabets = {
        "base32": lower.upper() + "234567",
        "lower": lower,
        "base36": lower + digits,
        "upper base36": lower.upper() + digits,
        "base52": string.ascii_letters,
        "base62": string.ascii_letters + digits,
        "base64": string.ascii_letters + digits + "+/",
    }
    rows = [
        (name, n, f"the key {''.join(draw.choices(symbols, k=n))} is new")
        for name, symbols in alphabets.items()
        for n in (24, 32, 40, 64)
        for _ in range(200)
    ]
    docs = spark.createDataFrame(rows, "name string, n int, text string")
    found = secret_scan.scan(docs, F.col("text")).groupBy("name", "n").agg(F.avg((F.size("secrets") > 0).cast("int")))
    shares = {(r[0], r[1]): r[2] for r in found.collect()}
    assert len(shares) == 28
    assert {key: share for key, share in shares.items() if share < (0.9 if key[1] < 32 else 0.97)} == {}


def test_ordinary_long_strings_are_no_secrets(spark):
    texts = ["src/main/java/org/example/StringUtilities", "Donaudampfschifffahrtsgesellschaft", "a-well-known-matter-of-fact"]
    texts += ["internationalization_of_names", "getElementsByClassNameAndIndex2", "https://example.org/news/2021/05/the-long-road-home"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r.text for r in secret_scan.scan(docs, F.col("text")).where(F.size("secrets") > 0).collect()] == []


def test_text_full_of_secrets_is_scanned_and_masked_in_one_go(spark):
    # Keys and passwords are drawn at random for this test.
    draw = random.Random(4)
    keys = ["".join(draw.choices(string.ascii_letters + string.digits, k=40)) for _ in range(1500)]
    named = [f"é{i} password={key[:10]}" if i % 3 == 0 else f"é{i} {key}" for i, key in enumerate(keys)]
    docs = spark.createDataFrame([("\n".join(named),)], "text string")
    row = secret_scan.scan(docs, F.col("text")).withColumn("masked", secret_scan.redact(F.col("text"), F.col("secrets"))).first()
    assert all(row.text[s.start : s.end] == s.found for s in row.secrets)
    assert [s.start for s in row.secrets if s.kind == 0] == [m.start() for m in re.finditer("password", row.text)]
    lines = row.masked.split("\n")
    assert [line for i, line in enumerate(lines) if i % 3 == 0] == [f"é{i} [secret]" for i in range(0, 1500, 3)]
    assert sum(line == f"é{i} [secret]" for i, line in enumerate(lines)) > 1450


def test_open_bins_are_bounded_and_never_overflow():
    draw, bins, used = random.Random(2), OpenBins(100, 5), Counter()
    for _ in range(5000):
        length = draw.randint(1, 100)
        number, offset = bins.place(length)
        assert offset == used[number]
        used[number] += length
        assert bins.open <= 5 and used[number] <= 100


def test_search_of_vectors_of_several_lengths_and_empty_tables(spark):
    rows = [(1, [1.0, 2.0]), (2, [3.0, 1.0]), (3, [1.0]), (4, None), (5, []), (6, [float("nan"), 1.0])]
    table = spark.createDataFrame(rows, "id long, v array<double>")
    found = vectors.finite_vectors(table, "id", "v")
    top = top_inner_products(found, found, 3).collect()
    assert {(r.query_id, r.rank, r.id, r.score) for r in top} == {(1, 1, 2, 5), (2, 1, 1, 5)}
    assert top_inner_products(found.where("false"), found, 3).count() == 0


def stages(spark, rows, columns=DOCS):
    """What every stage keeps, each fed with the one before."""
    docs, kept = spark.createDataFrame(rows, columns), []
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        kept.append(docs)
    return kept


def test_pipeline_stages_keep_what_they_should(spark):
    # Invented prose and an invented password.
    draw = random.Random(1)
    prose = [" ".join(draw.choices("the of and to in that is was for it".split(), k=60)) for _ in range(7)]
    rows = [(i, text, "en", "a" if i % 2 else None, len(text)) for i, text in enumerate(prose[:6])]
    rows += [(6, prose[0], None, "a", 1), (7, "12 34", "en", "a", 5), (8, None, None, None, None)]
    rows += [(9, prose[6] + " password=hunter2hunter2 end", "en", "b", 1), rows[3], (None, "Was it", "en", "a", 6)]
    known, single, masked, mixed, packed = stages(spark, [(*r, "x", 0) for r in rows], DOCS + ", mix string, _row int")
    assert sorted(r.doc_id for r in known.collect() if r.doc_id is not None) == [0, 1, 2, 3, 3, 4, 5, 6, 9]
    assert {r.lang for r in known.collect()} == {"en"}
    ids = [r.doc_id for r in single.collect()]
    assert sorted(i for i in ids if i is not None) == [0, 1, 2, 3, 4, 5, 9] and None in ids
    assert [r.text for r in masked.collect() if r.doc_id == 9] == [prose[6] + " [secret] end"]
    assert {r.doc_id for r in mixed.collect()} <= {*ids}
    assert packed.select("sequence_id").distinct().count() >= 1
    vocabulary = Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))
    ids = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in packed.collect()}
    pieces = {(doc_id, vocabulary.decode(tokens[:-1])) for doc_id, tokens in ids.items() if tokens[-1] == 2}
    assert pieces == {(r.doc_id, r.text) for r in mixed.collect()}


def test_a_sure_prediction_replaces_a_wrong_label(spark):
    # Invented prose; document 0 has the wrong label.
    draw = random.Random(3)
    words = {"en": "the of and to in that is was for it", "de": "der die und in den von zu das mit sich"}
    rows = [(i, " ".join(draw.choices(words[lang].split(), k=60)), lang, "a", 1) for i, lang in enumerate(["en", "de"] * 30)]
    rows[0] = (*rows[0][:2], "de", "a", 1)
    found = corpus_pipeline.identify_languages(spark, spark.createDataFrame(rows, DOCS), "")
    assert {r.doc_id: r.lang for r in found.collect()} == {i: ("en", "de")[i % 2] for i in range(60)}


def test_pipeline_of_no_documents(spark):
    assert [df.count() for df in stages(spark, [])] == [0] * 5
