"""Phrases, search and quality against brute force. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from retailstar.llm import lexical_search, phrases, quality


def expected_phrases(rows, least, top):
    """Collocations by counting all phrases of every piece."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", text or ""):
            words = [w for w in re.split("[ \t]+", piece.translate({n: n + 32 for n in range(65, 91)})) if w]
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    result = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inside = defaultdict(int)
        for p, a in frequent.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    inside[p[i:i + n]] = max(inside[p[i:i + n]], a)
        scored = []
        for p, a in frequent.items():
            if inside[p] < a:
                score, _, left, right = min((1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


def made_up_texts(n):
    draw = random.Random(5)
    words = ["of", "the", "The", "été", "x|y", "mill", "river", "old", "a", "ß", "\x00", "new\xa0word"]
    ends = [" ", " ", " ", " ", "\t ", ", ", ".", "\n", "!! ", "\r\n"]
    passage = " ".join(draw.choices(words, k=60))
    texts = ["".join(draw.choice(words) + draw.choice(ends) for _ in range(draw.randrange(40))) for _ in range(n)]
    return texts + [passage] * 30 + [f"{t} {passage}" for t in texts[:20]] + ["of " * 3000, None, "", " .\n", "mill"]


def test_phrases_equal_brute_force(spark):
    draw = random.Random(6)
    rows = [(t, draw.choice(["en", "de", None])) for t in made_up_texts(300)]
    documents = spark.createDataFrame([(t, lang, 1) for t, lang in rows], "text string, lang string, n int").repartition(5)
    for least, top in ((20, 2000), (3, 15)):
        assert sorted(tuple(r) for r in phrases.collocations(documents, least, top).collect()) == expected_phrases(rows, least, top)
    assert phrases.collocations(documents.limit(0)).count() == 0


def test_copies_of_a_passage_are_cut_alike():
    passage = b" ".join(b"w%d" % n for n in range(400))
    one, other = ({c for c, _ in phrases.chunks(start + passage)} for start in (b"", b"Some other words before. "))
    assert len(one & other) >= len(one) - 2 > 3
    assert sum(own for _, own in phrases.chunks(passage)) == 400


def expected_hits(documents, items, top):
    """Ranking by scoring every document for every item."""
    def terms(text):
        return re.findall("[^\x00-/:-@\\[-`{-\x7f]+", (text or "").translate({n: n + 32 for n in range(65, 91)}))

    counted = [(doc_id, Counter(terms(text))) for doc_id, text in documents]
    n_documents, total = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    having = Counter(t for _, c in counted for t in c)
    merged = defaultdict(set)
    for item_id, text in items:
        merged[item_id] |= set(terms(text))
    result = []
    for item_id, wanted in merged.items():
        scored = []
        for doc_id, c in counted:
            measure = 10 + 90 * c.total() * n_documents // max(total, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_documents + 2) / (2 * having[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * measure))
                for t in wanted if t in c
            )
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        result += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scored)[:top], 1)]
    return result


def test_search_equals_brute_force(spark, monkeypatch):
    documents = [(n // 2, t) for n, t in enumerate(made_up_texts(200))] + [(None, "old mill"), (None, "Old-MILL")]
    items = [(1, "the old mill"), (2, "River; river"), (2, "été"), (3, None), (4, "?"), (5, "nowhere"), (None, "ß the"), (1, "the old mill")]
    table = spark.createDataFrame([(a, b, 1) for a, b in documents], "doc_id long, text string, item_id int").repartition(5)
    wanted = spark.createDataFrame(items, "item_id int, text string")
    for size in (lexical_search.INDEX_BYTES, 10):
        monkeypatch.setattr(lexical_search, "INDEX_BYTES", size)
        found = [tuple(r) for r in lexical_search.search(table, wanted, 7).collect()]
        assert sorted(found, key=str) == sorted(expected_hits(documents, items, 7), key=str)
    assert lexical_search.search(table.limit(0), wanted).count() == lexical_search.search(table, wanted.limit(0)).count() == 0


def test_quality_of_held_out_texts(spark):
    draw = random.Random(8)
    words = [f"word{n}" for n in range(300)]
    good = [" ".join(draw.choices(words, k=draw.randrange(10, 60))).capitalize() + "." for _ in range(200)]
    poor = [f"{t.upper()} !! | click HERE" if n % 2 else " ".join(w for w in t.split() for _ in range(3)) for n, t in enumerate(good)]
    model = quality.train([(t, 1) for t in good[:150]] + [(t, 0) for t in poor[:150]])
    rows = [(t, 1) for t in good[150:]] + [(t, 0) for t in poor[150:]] + [(None, None), ("", None), (" \n", None)]
    table = spark.createDataFrame(rows, "text string, score int")
    found = table.select("text", F.col("score").alias("label"), quality.quality_score(F.col("text"), model).alias("found")).collect()
    high, low = ([r["found"] for r in found if r["label"] == label] for label in (1, 0))
    assert sum(h > b for h in high for b in low) >= 0.98 * len(high) * len(low)
    assert len({r["found"] for r in found if r["label"] is None}) == 1
    assert quality.scores(["x", None], quality.train([]), quality.Words()).tolist() == [0.5, 0.5]
    empty = spark.createDataFrame([], "doc_id long, text string, quality int")
    assert quality.training_rows(empty, empty, F.lit(True)) == []
