"""Phrase search, conversation tries and spelling variants against brute force, on small rows with odd cases."""

import hashlib
import random
import re
from collections import Counter, defaultdict

from larder.llm.phrase_index import contamination, find_phrases, write_phrase_index
from larder.llm.prefix_trie import prefix_trie
from larder.llm.spelling import letter_runs, spelling_variants

ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER))


def made_up_benchmark():
    """Invented items and documents that quote them whole, in part, in other case, or not at all."""
    draw = random.Random(8)
    vocabulary = [f"w{i}é" if i % 9 == 0 else f"Word{i}" for i in range(60)]
    items = [(i, " ".join(draw.choices(vocabulary, k=k))) for i, k in enumerate([40, 25, 12, 10, 9, 3, 1, 30])]
    items += [(8, None), (9, " .,"), (10, "the " * 14), (None, items[0][1]), (0, items[0][1]), (2, items[1][1])]
    docs = []
    for i in range(60):
        text = draw.choices(vocabulary, k=draw.randint(0, 50))
        quoted = words(draw.choice(items)[1])
        at = draw.randint(0, max(0, len(quoted) - 8))
        docs.append((i if i % 7 else None, "; ".join(text + quoted[at : at + draw.randint(5, 30)] + text[:4]).upper()))
    docs += [(100, None), (101, ""), (102, "The the, " * 3000), (103, docs[1][1]), (103, docs[2][1]), (103, docs[2][1])]
    return docs, items


def test_contamination_matches_brute_force(spark):
    docs, items = made_up_benchmark()
    phrases = defaultdict(set)
    for item, text in items:
        own = words(text)
        for k in range(max(1, len(own) - 9) if own else 0):
            phrases[tuple(own[k : k + 10])].add(item)
    want = []
    for doc, text in docs:
        own, hit, found = words(text), set(), set()
        for length in {len(p) for p in phrases}:
            for k in range(len(own) - length + 1):
                if (phrase := tuple(own[k : k + length])) in phrases:
                    hit.update(range(k, k + length))
                    found |= phrases[phrase]
        want.append((doc, len(own), len(hit), sorted(str(i) for i in found if i is not None)))
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = [(r.id, r.n_words, r.n_hit, r["items"]) for r in contamination(df, benchmark).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert contamination(df.limit(0), benchmark).count() == 0
    assert {r.n_hit for r in contamination(df, benchmark.limit(0)).collect()} == {0}


def test_phrases_are_found_near_their_places(spark, tmp_path):
    item = "one two three four five six seven eight nine ten"
    texts = [item, item.replace("four five", "five four"), item.replace("six", "six or so"), item.replace("two", "and so on and on"), "ten " + item[:-4]]
    write_phrase_index(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = {r.document: (r.exact, r.first, r.last) for r in find_phrases(index, items, slop=2).collect()}
    assert found[0] == (True, 0, 9) and found[1] == (False, 0, 9) and not found[2][0]
    assert set(found) == {0, 1, 2}
    assert {r.document for r in find_phrases(index, items).collect()} == {0}


def test_prefix_trie_matches_brute_force(spark):
    """Made-up chats: shared beginnings, copies, one that ends inside another, NULL fields and repeated turns."""
    draw = random.Random(9)
    chats = {}
    for c in range(0, 400, 2):
        lender = chats.get(draw.choice(list(chats))) if chats and draw.random() < 0.8 else []
        chats[c] = lender[: draw.randint(0, 6)] + [(draw.choice(["user", None]), draw.choice(["é", "", None, "b" * 50, str(c)])) for _ in range(draw.randint(0, 3))]
    chats[1] = [("user", str(i)) for i in range(300)]
    chats[3] = chats[1][:250]
    rows = [(c, i or None, role, text, 1) for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    df = spark.createDataFrame(rows + [(None, 0, "user", "lost", 1)], "conv_id long, turn long, role string, text string, node int").repartition(5)
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    members = defaultdict(list)
    for c in sorted(chats):
        turns = tuple((role or "", text or "") for role, text in chats[c])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append((c, depth == len(turns)))
    children, leaves, saved = Counter(n[:-1] for n in members if n), Counter(), Counter()
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
    want = []
    for node, own in members.items():
        ends = hashlib.sha256(",".join(str(c) for c, end in own if end).encode()).hexdigest()
        want.append((own[0][0], len(node), members[node[:-1]][0][0] if node else None, len(own), children[node], leaves[node], saved[node], ends))
    got = [tuple(r) for r in prefix_trie(df, conversations=ids).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert prefix_trie(df.limit(0)).count() == 0


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants_match_brute_force(spark):
    """Invented words with edits at every place, runs of one letter and very long words."""
    draw = random.Random(10)
    counts = {}
    for _ in range(12):
        word = "".join(draw.choices("abcé", k=draw.randint(7, 12)))
        counts[word] = draw.choice([30, 400])
        for _ in range(15):
            at, letter = draw.randint(0, len(word)), draw.choice("abcéz")
            counts.setdefault(draw.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]]), draw.randint(1, 40))
    counts |= {"a" * k: k for k in range(5, 15)} | {"ab" * 4000: 2, "ab" * 4000 + "c": 50, "b" + "ab" * 4000: 3}
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,)] * 9
    kept = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    want, form = {}, {}
    for w in kept:
        others = [v for v in kept if near(w, v)]
        best = min(others, key=lambda v: (-kept[v], v), default=None)
        form[w] = best if best and kept[best] >= 10 * kept[w] else None
        want[w] = [form[w], w, kept[w], len(others), kept.get(form[w])]
    for w in want:
        while form[want[w][1]]:
            want[w][1] = form[want[w][1]]
    got = {r.word: [r.form, r.root, r.n, r.n_near, r.form_n] for r in spelling_variants(spark.createDataFrame(rows, "word string")).collect()}
    assert got == want


def test_letter_runs(spark):
    df = spark.createDataFrame([(1, "Straßen-ÉTÉSabc x Abcdefg1hijklmnop"), (2, None), (3, "")], "doc_id long, text string")
    assert sorted((r.id, r.run) for r in letter_runs(df).collect()) == [(1, "abcdefg"), (1, "hijklmnop"), (1, "straßen"), (1, "ÉtÉsabc")]
