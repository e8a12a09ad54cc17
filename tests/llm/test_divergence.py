"""Vocabulary differences between sources against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from caretrail.llm import divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def expected(rows, min_documents, top):
    """rows: (text, lang, source), all strings."""
    counts, holders, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        counts[lang, source].update(terms)
        holders[lang].update(set(terms))
        groups[lang].add(source)
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in holders[lang].items() if n >= min_documents]

        def frequency(count):
            below = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // below for t in kept}

        q = frequency(sum((counts[lang, s] for s in sources), Counter()))
        p = {s: frequency(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(o, sum(abs(p[s][t] - p[o][t]) for t in kept)) for o in sources if o != s]
            terms = [(t, p[s][t] - q[t]) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                found = found if part == "pair" else found[:top]
                out += [(lang, s, part, item, value, k + 1) for k, (item, value) in enumerate(found)]
    return sorted(out)


def made_up_rows():
    rng = random.Random(3)
    words = ["Über", "Zebra", "apple", "Kiwi", "éa", "naïve", "x", "日本", "ab", "cd", "ef", "gh"]
    rows = []
    for i in range(160):
        text = rng.choice([" ", "-", "\n", "\x00", "1"]).join(rng.choices(words, k=rng.randint(0, 12)))
        rows.append((text, rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "S3", None, "é"])))
    rows += [(None, "en", "silent"), ("", "fr", "s1"), ("rare word", "fr", "s2"), ("rare word", "fr", "s2"),
             ("Kiwi " * 500_000 + "é" * 3_000_000 + " apple", "en", "long")]
    return rows + rows[:20]


def test_divergence_matches_plain_python(spark, monkeypatch):
    monkeypatch.setattr(divergence, "_SHARD_TERMS", 5)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, source string, term string, n int")
    got = divergence.source_divergence(docs, min_documents=5, top_terms=4).select(
        "lang", "source", "part", "item", "value", "rank").collect()
    assert sorted(map(tuple, got)) == expected([tuple(x or "" for x in r) for r in rows], 5, 4)


def test_counts_do_not_depend_on_how_much_a_task_holds(spark, monkeypatch):
    docs = spark.createDataFrame(made_up_rows(), "text string, lang string, source string")
    whole = {(r.lang, r.term, frozenset(r.counts)) for r in divergence.term_counts(docs, 5).collect()}
    batch = docs.select("lang", "source", "text").na.fill("").toArrow().combine_chunks().to_batches()
    monkeypatch.setattr(divergence, "_MERGE_ROWS", 20)
    monkeypatch.setattr(divergence, "_PASS_ON_ROWS", 10)
    many = list(divergence._partial_counts(iter(batch * 2)))
    sums = Counter()
    for part in many:
        for r in part.to_pylist():
            sums[r["lang"], r["source"], r["term"]] += r["n"]
    assert {k: 2 * c.n for k, c in (((lang, c.source, term), c) for lang, term, cs in whole for c in cs)}.items() <= sums.items()


def test_exact_frequencies_of_huge_counts():
    import numpy as np
    counts, total = np.array([10**15, 3]), np.array([7 * 10**14 * 9, 10**15])
    got = divergence._frequency(counts, total, 100, 5)
    assert got.tolist() == [1 + 10**9 * (int(c) + 5) // (int(t) + 500) for c, t in zip(counts, total)]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert divergence.source_divergence(docs).collect() == []
