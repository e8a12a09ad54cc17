"""Corpus operators against plain Python on small invented texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from caretrail.llm import decontaminate, language, lines, mixture, ngram_join, quality, repeats, toxicity, urls
from caretrail.llm import pseudonyms
from caretrail.llm.components import connected_components
from caretrail.llm.text import word_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BLANKS = " \t\n\x0b\x0c\r"
# Columns whose names operators use themselves.
SCHEMA = "doc_id long, text string, source string, lang string, n long, keep string, lines string, score double"


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Invented texts: copies, near copies, shared lines, odd and empty ones."""
    rng = random.Random(5)
    base = [prose(rng, 120) for _ in range(6)]
    shared = "This line of boilerplate stands in many documents"
    out = {}
    for i in range(40):
        words = rng.choice(base).split()
        for _ in range(rng.choice((0, 0, 1, 2, 5))):
            words[rng.randrange(len(words))] = prose(rng, 1)
        cut = rng.randrange(20, 100)
        out[i * 3 + 1] = " ".join(words[:cut]) + "\n" + shared + " \n" + " ".join(words[cut:])
    out |= {200: None, 201: "", 202: " \t\n ", 203: "four words are here", 204: "Four words are here",
            205: "x" * 3000, 206: "É à ü\n" * 300, 207: prose(rng, 9000), 208: "\n".join([shared] * 3)}
    return out


def frame(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", None, 1, "k", "l", 0.5) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_components_follow_long_chains(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, 101), (101, 100), (7, 7)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {(r.id, r.component_id) for r in rows} == {(i, 0) for i in range(31)} | {(100, 100), (101, 100)}


def test_near_duplicates_match_all_pairs(spark, texts):
    got = by_id(ngram_join.near_duplicates(frame(spark, texts).union(frame(spark, {1: texts[1]}))))
    sets = {}
    for i, t in texts.items():
        w = WORD.findall(lowered(t))
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()
    parent = {i: i for i in sets}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                parent[max(root(a), root(b))] = min(root(a), root(b))
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(s), root(i)) for i, s in sets.items()}


def test_links_between_members_that_do_not_link_to_the_first(spark):
    """A chain of edits: only neighbours are similar enough."""
    rng = random.Random(1)
    words = prose(rng, 200).split()
    texts = {}
    for i in range(12):
        texts[i] = " ".join(words)
        for k in range(3):
            words[i * 15 + k * 5] = prose(rng, 1)
    got = by_id(ngram_join.near_duplicates(frame(spark, texts)))
    assert {r.component_id for r in got.values()} == {0}


def test_growing_texts_link_past_a_first_one_of_another_size(spark):
    """Texts of 8, 10 and 12 shingles, each holding the one before: the last
    links to the second only."""
    texts = {3 * k + i: " ".join(f"w{k}x{j}" for j in range(n + 4)) for k in range(100) for i, n in enumerate((8, 10, 12))}
    got = by_id(ngram_join.near_duplicates(frame(spark, texts)))
    assert {d: r.component_id for d, r in got.items()} == {d: d // 3 * 3 for d in texts}


def test_large_cluster_is_joined_across_blocks(spark, monkeypatch):
    """Copies with their own changes: some pairs link and others do not."""
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", 700)
    rng = random.Random(5)
    base = [f"w{k}" for k in range(120)]
    texts = {}
    for doc in range(1, 61):
        words = list(base)
        for at in rng.sample(range(120), rng.choice([1, 2, 3, 4])):
            words[at] = f"own{doc}x{at}"
        texts[doc] = " ".join(words)
    sets = {d: {tuple(w[i:i + 5]) for i in range(len(w) - 4)} for d, w in ((d, t.split()) for d, t in texts.items())}
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    got = by_id(ngram_join.near_duplicates(frame(spark, texts)))
    assert {d: r.component_id for d, r in got.items()} == group
    assert 1 < len(set(group.values())) < 60


def test_repeated_lines_stay_in_the_first_document(spark, texts):
    got = by_id(lines.drop_repeated_lines(frame(spark, texts)))
    key = lambda line: lowered(line.strip(BLANKS))
    holders = defaultdict(set)
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    for i, t in texts.items():
        if t is None:
            assert got[i].text is None
            continue
        kept = [x for x in t.split("\n") if len(key(x)) < 10 or min(holders[key(x)]) == i]
        assert (got[i].text, got[i].n_lines_dropped) == ("\n".join(kept), t.count("\n") + 1 - len(kept))
        assert got[i].keep == "k"


@pytest.mark.parametrize("keep_first", [True, False])
def test_repeated_strings_match_every_position(spark, texts, keep_first, monkeypatch):
    length = 60
    got = by_id(repeats.remove_repeats(frame(spark, texts), length, keep_first))
    raw = {i: (t or "").encode() for i, t in sorted(texts.items())}
    count, seen = Counter(x[k : k + length] for x in raw.values() for k in range(len(x) - length + 1)), set()
    for i, x in raw.items():
        gone = set()
        for k in range(len(x) - length + 1):
            s = x[k : k + length]
            if (s in seen) if keep_first else count[s] > 1:
                gone.update(range(k, k + length))
            seen.add(s)
        assert bytes(got[i].kept) == bytes(c for k, c in enumerate(x) if k not in gone)
        assert (got[i].n_bytes, got[i].n_removed) == (len(x), len(gone))


def test_anchors_with_many_stretches_give_the_same_strings(spark, texts, monkeypatch):
    one = by_id(repeats.remove_repeats(frame(spark, texts), 60, False))
    monkeypatch.setattr(repeats, "MAX_STRETCHES", 1)
    assert by_id(repeats.remove_repeats(frame(spark, texts), 60, False)) == one


def test_text_measures_match_plain_python(spark, texts):
    got = by_id(quality.text_measures(frame(spark, texts)))
    for i, t in texts.items():
        t = t or ""
        words, places = WORD.findall(t), defaultdict(list)
        for k in range(len(words) - 7):
            places[tuple(words[k : k + 8])].append(k)
        covered = {j for p in places.values() if len(p) > 1 for k in p for j in range(k, k + 8)}
        full = [x for x in t.split("\n") if x.strip(BLANKS)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)), len(full) - len(set(full)), len(covered))


def test_boilerplate_goes_and_depleted_documents_are_rejected(spark):
    rng = random.Random(3)
    menu = "home news contact imprint privacy terms of use and more links to follow here"
    texts = {i: prose(rng, 30) + "\n" + menu + "\n" + prose(rng, 30) for i in range(30)}
    texts[40] = prose(rng, 8) + "\n" + menu + "\n" + prose(rng, 5)
    copied = prose(rng, 30) + "\n" + prose(rng, 30)
    texts |= {i: copied for i in range(50, 90)}  # copies are no boilerplate
    docs = frame(spark, texts).withColumn("source", F.lit("one"))
    got = by_id(quality.quality_report(docs, max_documents=20))
    assert [i for i, r in got.items() if not r.kept] == [40]
    kept = by_id(quality.clean_documents(docs, max_documents=20))
    assert menu not in kept[3].text and kept[3].text.count("\n") == 1
    assert kept[60].text == copied


def test_near_copies_make_no_boilerplate(spark):
    """Each copy has one line of its own."""
    rng = random.Random(12)
    lines_ = [prose(rng, 8) for _ in range(10)]
    texts = {i: "\n".join(prose(rng, 8) if k == i % 10 else x for k, x in enumerate(lines_)) for i in range(60)}
    docs = frame(spark, texts).withColumn("source", F.lit("one"))
    assert {i: r.text for i, r in by_id(quality.clean_documents(docs)).items()} == texts


def test_boilerplate_of_several_lines_goes_as_a_whole(spark):
    rng = random.Random(6)
    footer = "\n".join(prose(rng, 6) for _ in range(4))
    texts = {i: prose(rng, 60) + "\n" + footer for i in range(25)} | {30: prose(rng, 8) + "\n" + footer}
    docs = frame(spark, texts).withColumn("source", F.lit("one"))
    got = by_id(quality.clean_documents(docs, max_documents=20))
    assert {i: r.text for i, r in got.items()} == {i: texts[i].split("\n")[0] for i in range(25)}


def test_a_line_repeated_in_one_document_is_no_boilerplate(spark):
    rng = random.Random(8)
    refrain = "the same refrain again and again"
    texts = {1: "\n".join(prose(rng, 9) + "\n" + refrain for _ in range(30)), 2: prose(rng, 30) + "\n" + refrain}
    docs = frame(spark, texts).withColumn("source", F.lit("one"))
    assert quality.boilerplate_lines(docs, max_documents=20).count() == 0


def test_benchmark_items_are_found_with_small_changes(spark):
    rng = random.Random(9)
    items = {1: prose(rng, 40), 2: prose(rng, 55), 3: "only four words here", 4: None, 5: ""}
    edited = items[2].split()
    edited[20] = "changed"
    docs = {1: prose(rng, 300) + " " + items[1].upper().replace(" ", ", ") + " " + prose(rng, 200),
            2: prose(rng, 50) + " " + " ".join(edited), 3: prose(rng, 400), 4: None, 5: "", 6: items[1]}
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = decontaminate.benchmark_passages(frame(spark, docs), bench).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(1, 1), (2, 2), (6, 1)}
    assert {r.doc_id: r.first_word for r in got} == {1: 300, 2: 50, 6: 0}
    assert set(by_id(decontaminate.decontaminate(frame(spark, docs), bench))) == {3, 4, 5}


def test_cut_and_edited_benchmark_items_match_every_window(spark):
    rng = random.Random(12)
    items = [(k, prose(rng, rng.randint(3, 90))) for k in range(60)]
    items += [(60, "again and " * 12), (61, items[0][1])]
    texts = ["", items[5][1], items[7][1].rsplit(" ", 2)[0], "again and " * 30]
    for _, text in items:
        words = text.split()
        words = words[: len(words) - rng.randint(0, len(words) // 9)]
        if rng.random() < 0.4:
            words[rng.randrange(len(words))] = "edited"
        texts.append(" ".join([prose(rng, 30), *words, prose(rng, 40)]))
    grams = lambda w, n: Counter(tuple(w[k : k + n]) for k in range(len(w) - n + 1))
    wanted = {}
    for doc, text in enumerate(texts):
        words = text.split()
        for item, other in items:
            other = other.split()
            n, size = min(5, len(other)), min(len(other), len(words))
            a = grams(other, n)
            for start in range(len(words) - size + 1 if size >= n else 0):
                b = grams(words[start : start + size], n)
                shared = (a & b).total()
                alike = shared / (a.total() + b.total() - shared)
                if alike >= 0.8 and alike > wanted.get((doc, item), (0,))[0]:
                    wanted[doc, item] = alike, start, size
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.benchmark_passages(frame(spark, dict(enumerate(texts))), bench).collect()
    assert {(r.doc_id, r.item_id): (r.similarity, r.first_word, r.n_words) for r in got} == wanted


def test_block_tables_hold_every_fingerprint_within_the_radius():
    rng = np.random.default_rng(3)
    index = decontaminate.ItemIndex([(1, prose(random.Random(3), 40))], 5)
    (_, near), = index.tables[5][36]
    for _ in range(2000):
        flipped = np.zeros(128, np.uint8)
        flipped[rng.choice(128, decontaminate.RADIUS, replace=False)] = 1
        other = index.prints[0] ^ np.packbits(flipped).view(np.uint64)
        assert any(table[value] for table, value in zip(near, other.view(np.uint16)))


def test_altered_benchmark_items_are_hardly_ever_missed():
    """Items cut or edited up to the least similarity that counts, in other text."""
    rng = random.Random(21)
    items = [(k, prose(rng, rng.randint(12, 120))) for k in range(400)]
    index = decontaminate.ItemIndex(items, 5)
    found = 0
    for k, text in items:
        words = text.split()
        # A similar window shares eight ninths of the item's shingles.
        lost = (len(words) - 4) // 9
        if lost >= 5 and rng.random() < 0.5:
            words[rng.randrange(lost, len(words))] = "edited"
            lost -= 5
        words = words[lost:] if rng.random() < 0.5 else words[: len(words) - lost]
        whole = " ".join([prose(rng, rng.randint(20, 60)), *words, prose(rng, rng.randint(20, 60))])
        raw = np.frombuffer(whole.encode(), np.uint8)
        hashes, bounds = word_hashes(raw, np.array([0, len(raw)]), alphanumeric=True)
        found += any(item == k for _, item, *_ in decontaminate._find(hashes, bounds, index, 0.8))
    assert found >= 0.98 * len(items)


def test_mix_keeps_every_source_within_one_block(spark):
    sizes = {"a": 400, "b": 90, "c": 33, None: 20}
    rows = [(i, s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    weights = {"a": 0.5, "b": 0.3, "c": 0.2}
    got = mixture.mix_sources(docs, weights, block_size=4).orderBy("position").collect()
    assert sorted(r.doc_id for r in got) == [i for i, _ in rows]
    assert len({r.position for r in got}) == len(got)
    mixed = [r for r in got if r.in_mix]
    assert len(mixed) > 120 and got[: len(mixed)] == mixed
    counts = Counter()
    for slot, first in enumerate(range(0, len(mixed), 4), start=1):
        block = mixed[first : first + 4]
        assert len({r.source for r in block}) == 1
        counts[block[0].source] += 1
        assert all(abs(counts[s] - w * slot) < 1 for s, w in weights.items())


def test_a_tiny_source_does_not_end_the_mix(spark):
    rows = [(i, "a" if i % 3 else "b") for i in range(3000)] + [(5000 + i, None) for i in range(3)]
    got = mixture.mix_sources(spark.createDataFrame(rows, "doc_id long, source string"), block_size=4).collect()
    assert len(got) == 3003 and sum(r.in_mix for r in got) > 2000
    ends = {r.source: r.source_end for r in got}
    assert ends[None] < ends["b"] < ends["a"]


def test_pseudonyms_keep_formats_and_links(spark):
    # All values are made up for this test.
    values = ["jo.doe7@mail.example.com", "4111 1111 1111 1111", "+1 (555) 010-9999", "10.20.30.40",
              "1984-02-29", "31/12/1999", "123-45-6789", "password=hunter2hunter2", "4111 1111 1111 1112", "999.1.2.3"]
    docs = {1: "a " + " b ".join(values) + " c", 2: f"again {values[0]} and {values[1]}.", 3: None, 4: "", 5: "no data"}
    got = by_id(pseudonyms.pseudonymise(frame(spark, docs), "k1"))
    new = re.split(r"^a | b | c$", got[1].text)[1:-1]
    assert got[1].n_replaced == 8 and new[8:] == values[8:]
    shape = lambda v: re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", v)))
    for k in (0, 1, 2, 6):
        assert new[k] != values[k] and shape(new[k]) == shape(values[k])
    assert got[2].text == f"again {new[0]} and {new[1]}."
    digits = [int(c) for c in new[1] if c.isdigit()][::-1]
    assert sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0
    assert (got[3].text, got[4].text, got[5].text) == (None, "", "no data")
    assert by_id(pseudonyms.pseudonymise(frame(spark, docs), "k2"))[1].text != got[1].text


def test_pseudonyms_are_one_to_one(spark):
    numbers = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("v"))
    permuted = numbers.select(pseudonyms.permute_characters(F.col("v"), "key", F.lit("t")).alias("v"))
    assert {r.v for r in permuted.collect()} == {f"{i:03d}" for i in range(1000)}


def test_toxicity_learns_that_terms_meet(spark):
    """Neither made-up term is toxic alone; together they are."""
    rng = random.Random(2)
    rows = []
    for i in range(1200):
        a, b = rng.random() < 0.5, rng.random() < 0.5
        rows.append((i, prose(rng, 15) + " zork" * a + " " + prose(rng, 15) + " quux" * b, int(a and b)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(labelled.drop("toxic"), labelled.where("doc_id < 900").select("doc_id", "toxic"))
    test = labelled.where("doc_id >= 900")
    got = by_id(toxicity.score_documents(test, model))
    assert sum((got[i].score >= 0.5) == bool(y) for i, _, y in rows[900:]) >= 294
    odd = toxicity.score_documents(frame(spark, {1: None, 2: ""}), model).collect()
    assert len(odd) == 2 and all(0 <= r.score < 0.5 for r in odd)


def test_language_is_told_from_letters(spark):
    rng = random.Random(4)
    letters = {"xx": "abcde", "yy": "defgh", "zz": "éàüßa"}
    rows = [(i, " ".join("".join(rng.choices(letters[k], k=5)) for _ in range(12)), k)
            for i in range(300) for k in [rng.choice(sorted(letters))]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id < 200"))
    got = by_id(language.identify(docs, model))
    assert sum(got[i].lang_pred == k for i, _, k in rows[200:]) >= 98
    odd = by_id(language.identify(frame(spark, {1: None, 2: "", 3: "12 34 !?", 4: "«—»", 5: "é"}), model))
    assert [odd[i].lang_pred for i in range(1, 5)] == ["und"] * 4 and odd[5].lang_pred != "und"


def test_urls_follow_rules_then_templates(spark):
    rules = [("org/", "allow"), ("a.org/x/", "block"), ("com/", "allow"), ("com/bad/", "block")]
    rows = [(1, "http://B.A.org/x/1?q#f"), (2, "ftp://a.org/xy"), (3, None), (4, "no scheme"), (5, "http://a.org"),
            (6, "https://n.net/bad/7"), (7, "https://n.net/good/7"), (8, "http://xa.org/x/1"), (8, "http://xa.org/x/1")]
    rows += [(100 + i, f"http://h{i % 3}.com/{'bad' if i % 2 else 'good'}/{i}") for i in range(60)]
    pages = spark.createDataFrame(rows, "page_id long, url string").withColumn("host", F.lit("clash"))
    got = urls.judge_urls(pages, rules).collect()
    assert len(got) == len(rows)
    seen = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got}
    assert seen[1] == ("b.a.org", "/x/1", "a.org/x/", "block")
    assert seen[2] == ("a.org", "/xy", "org/", "allow")
    assert seen[3][:3] == ("", "", None) and seen[4][:3] == ("", "", None)
    assert seen[5][:3] == ("a.org", "", None)
    assert seen[6][2:] == (None, "block") and seen[7][2:] == (None, "allow")
    assert seen[8][2:] == ("org/", "allow")


def test_empty_tables(spark):
    docs = frame(spark, {})
    bench = spark.createDataFrame([], "item_id long, text string")
    model = language.train(docs)
    for result in (
        ngram_join.near_duplicates(docs), lines.drop_repeated_lines(docs), repeats.remove_repeats(docs),
        quality.quality_report(docs), quality.clean_documents(docs), mixture.mix_sources(docs),
        decontaminate.benchmark_passages(docs, bench), pseudonyms.pseudonymise(docs, "k"),
        language.identify(docs, model),
        toxicity.score_documents(docs, toxicity.train(docs, docs.select("doc_id", F.lit(1).alias("toxic")))),
        urls.judge_urls(spark.createDataFrame([], "page_id long, url string"), [("org/", "allow")]),
    ):
        assert result.count() == 0
    one = language.identify(frame(spark, {1: "words"}), model).first()
    assert (one.lang_pred, one.score) == ("und", 0.0)
