"""Corpus operators against brute force, on small rows that hold the odd cases."""

import base64
import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm import fingerprints, secrets
from larder.llm.line_dedup import drop_repeated_lines
from larder.llm.mixing import mix_sources
from larder.llm.near_duplicates import near_duplicate_groups, near_duplicates
from larder.llm.nearest import nearest_neighbours
from larder.llm.packing import pack_documents
from larder.llm.queries import document_fingerprints, packed_sequences
from larder.llm.repeated_passages import drop_repeated_passages
from larder.llm.secrets import find_secrets
from larder.llm.toxicity import score_toxicity, train_toxicity
from larder.llm.warc import page_records, read_warc, write_warc

SPACE = " \t\n\x0b\f\r"
ASCII_LOWER = {c: c + 32 for c in range(65, 91)}
SCHEMA = "doc_id long, text string, source string, row string, `n.dropped` int"


def made_up_texts():
    """Invented documents: copies, near copies, shared lines, long, empty and NULL texts."""
    draw = random.Random(5)
    vocabulary = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(400)]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randint(1, 90))) for _ in range(40)]
    texts += [texts[0], texts[0], texts[3].lower(), texts[5] + " more"]
    footer = "\n  All rights reserved by nobody. \t"
    texts += [t + footer for t in texts[:6]] + [footer, footer.upper() + "\n" + footer, "", "\n\n", "one", "a a a " * 40, None]
    texts.append("\n".join(" ".join(draw.choices(vocabulary, k=12)) for _ in range(3000)))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, None if i % 5 == 0 else f"s{i % 3}", "kept", i) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def odd(spark):
    """NULL ids, a repeated row and an id with two texts."""
    same = "this very long line stands in every one of these rows"
    rows = [(None, same), (None, same), (1, same), (1, same), (2, "short"), (2, same), (None, None)]
    return spark.createDataFrame([(i, t, None, None, None) for i, t in rows], SCHEMA)


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_lines_match_brute_force(docs):
    texts, holders = texts_of(docs), defaultdict(set)
    key = lambda line: line.strip(SPACE).translate(ASCII_LOWER)
    for i, text in texts.items():
        for line in text.split("\n"):
            holders[key(line)].add(i)
    for row in drop_repeated_lines(docs).collect():
        lines = texts[row.doc_id].split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == row.doc_id]
        assert (row.text, row.n_lines, row.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
        assert row.row == "kept"


def test_fingerprints_find_equality_and_edits(spark):
    text = "\n".join(f"Paragraph {i} says something." for i in range(30))
    rows = [(text, text), (text, text.replace("Paragraph 17", "Passage 17")), (text, text + "\nOne more."), (None, ""), ("a", "b")]
    df = spark.createDataFrame(rows, "a string, b string")
    a, b = fingerprints.merkle_tree(F.col("a")), fingerprints.merkle_tree(F.col("b"))
    stored = df.select(fingerprints.rendered(a).alias("a"), fingerprints.rendered(b).alias("b"))
    a, b = fingerprints.parsed(F.col("a")), fingerprints.parsed(F.col("b"))
    near = fingerprints.likeness(a, b)
    got = stored.select((a["root"] == b["root"]).alias("same"), fingerprints.edited_paragraphs(a, b).alias("at"), near.alias("near")).collect()
    assert [r.same for r in got] == [True, False, False, True, False]
    assert [r.at for r in got] == [[], [17], [30], [], [0]]
    assert [r.near for r in got][0] == 1.0 and 0.9 < got[1].near < 1 and got[3].near == 1.0 and got[4].near == 0.0


def brute_likeness(a, b):
    """Shared pieces of two texts, those of paragraphs equal at their place counted as they are."""
    if a == b:
        return 1.0
    lines = [[re.findall(fingerprints.PIECE, line) for line in text.split("\n")] for text in (a, b)]
    same = [i for i, (x, y) in enumerate(zip(*lines)) if x == y]
    equal = sum(len(lines[0][i]) for i in same)
    x, y = ({piece for i, line in enumerate(side) if i not in set(same) for piece in line} for side in lines)
    total = 2 * equal + len(x) + len(y)
    return 2 * (equal + len(x & y)) / total if total else 0.0


def test_edited_copies_match_brute_force(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    texts = texts_of(docs)
    order = sorted(texts, reverse=True)
    rows = document_fingerprints(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for row in rows:
        own = texts[row.doc_id]
        following = texts[order[(order.index(row.doc_id) + 1) % len(order)]]
        half = len(own) // 2
        edited = own[: len(own) - half] + following[:half]
        assert row.n_chars == len(own)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (row.fingerprint == row.edited_fingerprint) == (own == edited)
        assert row.near_edited == pytest.approx(brute_likeness(own, edited))
        assert row.near_next == pytest.approx(brute_likeness(own, following))


def test_passages_match_brute_force(docs):
    texts, seen, kept = texts_of(docs), set(), {}
    for i in sorted(texts):
        words = texts[i].encode().split()
        covered = [False] * len(words)
        for start in range(len(words) - 19):
            window = tuple(words[start : start + 20])
            if window in seen:
                covered[start : start + 20] = [True] * 20
            seen.add(window)
        kept[i] = (len(words), b" ".join(w for w, c in zip(words, covered) if not c).decode())
    got = {r.doc_id: (r.n_words, r.text) for r in drop_repeated_passages(docs).collect()}
    assert got == kept


@pytest.mark.parametrize("length", [2, 5])
def test_near_duplicates_match_brute_force(docs, length):
    sets = {}
    for i, text in texts_of(docs).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(ASCII_LOWER))
        runs = [tuple(words[k : k + length]) for k in range(len(words) - length + 1)] or [tuple(words)] * bool(words)
        sets[i] = set(runs)
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = near_duplicate_groups(docs, shingle_words=length).collect()
    assert {r.id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_known_secrets_keep_their_places(spark):
    """Made-up credentials, with characters of two UTF-16 units before them."""
    texts = [
        '😀é API_key: "abcdefghijkl" and token=short',
        "token=api_key: abcdefghijklmnop AKIAABCDEFGHIJKLMN 0123456789abcdef0",
        "no secret here, but onthtionwhonattionnd and 2024-01-01T00-00-00Z-2024",
        None,
    ]
    got = find_secrets(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    for row in got:
        want = []
        for kind, pattern, group, least in secrets.FORMATS:
            want += [(m.start(), m.end(), kind) for m in re.finditer(pattern, row.text or "", re.ASCII) if len(m.group(group)) >= least]
        assert [(s.start, s.end, s.kind) for s in row.secrets if s.kind != "random"] == sorted(want)


def test_long_checksum_lists_keep_every_span(spark):
    """A made-up list of checksums: one text with very many matches."""
    lines = [hashlib.sha256(str(i).encode()).hexdigest() + f"  é{i}.txt" for i in range(10_000)]
    text = "\n".join(lines)
    (row,) = find_secrets(spark.createDataFrame([(text,)], "text string")).collect()
    want = [m.span() for m in re.finditer("[0-9a-f]{16,}", text)]
    assert [(s.start, s.end) for s in row.secrets if s.kind == "hex"] == want
    assert len(row.secrets) == len(want)


def test_random_tokens_are_told_from_words(spark):
    """Made-up random keys among made-up ordinary identifiers."""
    draw = random.Random(3)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    random_keys = ["".join(draw.choices(letters, k=40)) for _ in range(60)]
    ordinary = ["".join(draw.choices(["the", "ing", "tion", "er", "data"], k=12)) for _ in range(60)]
    df = spark.createDataFrame([(f"see {t} now",) for t in random_keys + ordinary], "text string")
    got = [(r.text[4:-4], len(r.secrets)) for r in find_secrets(df).collect()]
    assert sum(n for t, n in got if t in random_keys) >= 50
    assert sum(n for t, n in got if t in ordinary) == 0


def test_random_keys_are_found_inside_paths(spark):
    """Made-up random keys in made-up URLs and names, among URLs of words only."""
    draw = random.Random(4)
    plain = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    places = [("https://example.com/reset-password/", plain), ("https://example.com/reset/", plain + "-_"), ("https://example.com/my_site/of-", plain + "+/")]
    rows = []
    for place, letters in places:
        rows += [(place, draw.choice(plain) + "".join(draw.choices(letters, k=38)) + draw.choice(plain)) for _ in range(60)]
    words = ["the", "string", "nation", "over", "data"]
    rows += [("https://example.com/the-news/", "-".join(draw.choices(words, k=8))) for _ in range(60)]
    df = spark.createDataFrame(rows, "place string, key string").withColumn("text", F.concat("place", "key", F.lit(" now")))
    found = defaultdict(list)
    for r in find_secrets(df).collect():
        assert all(r.text[s.start : s.end] == s.found for s in r.secrets)
        found[r.place].append((any(r.key in s.found for s in r.secrets), len(r.secrets)))
    assert all(sum(whole for whole, _ in found[place]) >= 50 for place, _ in places)
    assert sum(n for _, n in found["https://example.com/the-news/"]) == 0


def test_neighbours_match_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(600, 16))
    vectors[100:140] = vectors[50]  # equal vectors tie
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    bad = [(900, None), (901, [0.0] * 16), (902, [float("nan")] + [1.0] * 15), (903, [None] + [1.0] * 15), (None, [1.0] * 16)]
    df = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in nearest_neighbours(df, df.filter("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 600, 50):
        score = np.round(unit @ unit[q], 12)
        best = [i for i in np.lexsort((np.arange(600), -score)) if i != q][:5]
        hits += len(set(best) & set(got[q]))
    assert set(got) == set(range(0, 600, 50)) and hits >= 0.9 * 60
    assert got[50] == [100, 101, 102, 103, 104] and got[100] == [50, 101, 102, 103, 104]


def test_tied_neighbours_go_by_id(spark):
    """Vectors of one direction, from tiny to huge: every cosine is the same."""
    part = [3.0, -1.5, 0.25, 7.0]
    rows = [(i, [x * 2.0 ** (20 * i - 400) for x in part]) for i in range(40)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    got = nearest_neighbours(df, df.filter("vec_id in (3, 20)")).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in got] == [(3, i) for i in (0, 1, 2, 4, 5)] + [(20, i) for i in range(5)]


def test_toxicity_learns_from_positive_examples(spark):
    """Made-up texts; an invented word marks the toxic ones."""
    draw = random.Random(2)
    words = [f"{a}{b}" for a in "bcdfghklmn" for b in ("ala", "eno", "iru", "osa")]
    rows = []
    for i in range(600):
        text = draw.choices(words, k=30)
        rows.append((i, " ".join(text + ["grumblo"] * 2 if i % 5 == 0 else text)))
    df = spark.createDataFrame(rows + [(1000, None), (1001, "")], "doc_id long, text string")
    model = train_toxicity(df, df.filter("doc_id < 300 and doc_id % 5 = 0").select("doc_id"), 0.2)
    got = {r.doc_id: r.toxicity for r in score_toxicity(df, model).collect()}
    assert all((got[i] >= 0.5) == (i % 5 == 0) for i in range(300, 600))
    assert got[1000] == got[1001] < 0.5
    none = train_toxicity(df, df.filter("false").select("doc_id"), 0.2)
    assert abs(score_toxicity(df, none).first().toxicity - 0.2) < 1e-6


def test_packing_keeps_all_text_and_separates_conflicts(docs):
    texts, pieces, bins = texts_of(docs), defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, capacity=700).collect():
        pieces[r.doc_id].append((r.start, r.text))
        bins[r.bin_id].append(r)
    assert {i: "".join(t for _, t in sorted(p)) for i, p in pieces.items()} == texts
    for held in bins.values():
        assert sum(r.length for r in held) <= 700 and sorted(r.place for r in held) == list(range(len(held)))
        sources = [r.source for r in held if r.source]
        assert len(sources) == len(set(sources)) and len({texts[r.doc_id] for r in held}) == len(held)


def test_packed_table_holds_all_text_and_columns(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    packed = packed_sequences(spark, str(tmp_path))
    assert packed.columns == [*docs.columns, "start", "length", "bin_id", "place"]
    pieces = defaultdict(list)
    for r in packed.collect():
        pieces[r.doc_id].append((r.start, r.text))
        assert r.row == "kept" and r["n.dropped"] * 3 == r.doc_id
    assert {i: "".join(t for _, t in sorted(p)) for i, p in pieces.items()} == texts_of(docs)


def test_packed_table_separates_near_copies(spark, tmp_path):
    """Invented near copies from different sources or none, some without an id, and blank texts."""
    words = [f"w{i}" for i in range(200)]
    near = [" ".join([*words[:-1], f"end{i}"]) for i in range(12)]
    rows = [(None if i % 4 == 3 else i, t, f"s{i}" if i % 2 else None) for i, t in enumerate(near)] + [(20, " ", None), (21, " ", None)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    got = packed_sequences(spark, str(tmp_path)).collect()
    assert sorted(r.text for r in got) == sorted(t for _, t, _ in rows)
    assert len({r.bin_id for r in got if r.text != " "}) == len(near)
    assert len({r.bin_id for r in got if r.text == " "}) == 2


def test_mixing_reaches_target_weights(spark):
    rows = spark.range(20000).selectExpr("id doc_id", "case when id % 4 = 0 then 'small' when id % 40 = 1 then null else 'large' end source")
    mixed = mix_sources(rows, weights={"small": 3.0, "large": 1.0})
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(counts) == {"small", "large"}
    assert abs(counts["small"] - 15000) < 600 and abs(counts["large"] - 5000) < 400
    again = mix_sources(rows.repartition(7), weights={"small": 3.0, "large": 1.0})
    assert mixed.exceptAll(again).count() == 0


def test_archives_round_trip(spark, tmp_path):
    bodies = ["<p>é</p>", "<p>é</p>", "", None, "long " * 300000, "x\r\n\r\ny"]
    pages = spark.createDataFrame([(i, f"http://a/{i}\nb" if i else None, b) for i, b in enumerate(bodies)], "page_id long, url string, html string")
    write_warc(page_records(pages).repartition(2), str(tmp_path / "archive"))
    records = {r.record_id: r for r in read_warc(spark, str(tmp_path / "archive")).collect()}
    first = {}
    for i, body in enumerate(bodies):
        data = (body or "").encode()
        leader = first.setdefault(data, i)
        r = records[f"<urn:page:{i}>"]
        assert r.payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert r.payload_bytes == len(data) and r.target_uri == (f"http://a/{i}%0Ab" if i else None)
        assert (r.record_type, r.refers_to) == (("response", None) if leader == i else ("revisit", f"<urn:page:{leader}>"))
        assert bytes(r.payload) == (data if leader == i else b"")
    some = read_warc(spark, str(tmp_path / "archive"), ["record_id", "record_type"]).filter("record_type = 'revisit'")
    assert {r.record_id for r in some.collect()} == {"<urn:page:1>", "<urn:page:3>"}


def test_odd_and_empty_tables(spark, odd):
    model = train_toxicity(odd, odd.select("doc_id").limit(0), 0.1)
    operators = [
        drop_repeated_lines,
        drop_repeated_passages,
        near_duplicates,
        find_secrets,
        pack_documents,
        lambda d: score_toxicity(d, model),
    ]
    for operator in operators:
        assert operator(odd).count() == odd.count()
        assert operator(odd.limit(0)).count() == 0
    assert mix_sources(odd).count() >= 0 and mix_sources(odd.limit(0)).count() == 0
    empty = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert nearest_neighbours(empty, empty).count() == 0
    # Rows that repeat an id and a text keep it; NULL ids lose nothing.
    assert drop_repeated_passages(odd).filter("n_removed > 0").count() == 0
