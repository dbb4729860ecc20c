"""Operations on whole tables against brute force, with nulls, repeated rows and clashing columns. Texts are made up."""

import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from retailstar.llm import decontaminate, line_dedup, ngram_join, sharding

WORDS = [f"w{n}" for n in range(60)]
DOCUMENTS = [
    (1, " ".join(WORDS)), (2, " ".join(WORDS[:-1] + ["new"])), (3, " ".join(WORDS)), (3, " ".join(WORDS)),
    (4, None), (5, ""), (6, "two words"), (7, "Two  WORDS"), (8, " ".join(WORDS[:30])), (9, "é " * 40), (None, "two words"),
]


def table(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)


def test_near_equal_documents_form_groups(spark):
    found = Counter(tuple(r) for r in ngram_join.shingle_groups(table(spark, DOCUMENTS)).collect())
    assert found == Counter([
        (1, 57, 1), (2, 57, 1), (3, 57, 1), (3, 57, 1), (4, 0, 4), (5, 0, 5), (6, 1, 6), (7, 1, 6), (8, 27, 8), (9, 1, 9), (None, 1, 6),
    ])
    assert ngram_join.shingle_groups(table(spark, [])).count() == 0


def test_documents_that_quote_one_passage_are_not_all_compared(spark, monkeypatch):
    texts = [" ".join(WORDS[:30] + [f"own{n}x{i}" for i in range(30)]) for n in range(ngram_join.BLOCK + 50)]
    texts[7] = texts[3] + " more"
    sizes, compare = [], ngram_join._compare

    def watched(members, *others):
        sizes.extend(r["count"] for r in members.groupBy("root").count().collect())
        return compare(members, *others)

    monkeypatch.setattr(ngram_join, "_compare", watched)
    found = ngram_join.shingle_groups(table(spark, list(enumerate(texts)))).collect()
    assert {r.doc_id: r.component_id for r in found} == {n: 3 if n == 7 else n for n in range(len(texts))}
    assert max(sizes) < 10


def test_few_documents_that_quote_one_passage_are_not_compared(spark, monkeypatch):
    texts = [" ".join(WORDS[:30] + [f"own{n}x{i}" for i in range(30)]) for n in range(60)]
    compared, compare = [], ngram_join._compare

    def watched(members, *others):
        compared.extend(r["node"] for r in members.select("node").collect())
        return compare(members, *others)

    monkeypatch.setattr(ngram_join, "_compare", watched)
    found = ngram_join.shingle_groups(table(spark, list(enumerate(texts)))).collect()
    assert {r.doc_id: r.component_id for r in found} == {n: n for n in range(len(texts))}
    assert not compared


def test_pipeline_keeps_one_of_documents_alike_on_five_words(spark):
    text = " ".join(WORDS[:50])
    documents = table(spark, [(1, text), (2, text.replace("w25", "new")), (3, text.replace("w15", "new").replace("w35", "new"))])
    assert [r.doc_id for r in corpus_pipeline.one_of_each_group(spark, documents.where("doc_id < 3"), "").collect()] == [1]
    assert {r.component_id for r in ngram_join.shingle_groups(documents).collect()} == {1, 2, 3}


def test_benchmark_passages_equal_brute_force(spark):
    items = [(1, " ".join(WORDS[10:30])), (2, "two words"), (3, None), (4, "!"), (None, "w1"), (5, " ".join(WORDS[40:55]) + " end")]
    documents = table(spark, DOCUMENTS).withColumnRenamed("doc_id", "key")
    found = decontaminate.benchmark_passages(documents, table(spark, items, "item_id int, text string"), ["key", "text"])
    got = Counter((r.key, r.n_words, tuple(r.hit_words), tuple(r.hit_items)) for r in found.collect())
    windows = {tuple(t.split()[i:i + 13]): n for n, t in ((1, items[0][1]), (5, items[5][1])) for i in range(len(t.split()) - 12)}
    windows[("two", "words")] = 2
    expected = Counter()
    for key, text in DOCUMENTS:
        words = (text or "").lower().split()
        hits = [(i, w, n) for w, n in windows.items() for i in range(len(words)) if tuple(words[i:i + len(w)]) == w]
        expected[key, len(words), tuple(sorted({j for i, w, _ in hits for j in range(i, i + len(w))})), tuple(sorted({str(n) for *_, n in hits}))] += 1
    assert got == expected
    assert decontaminate.benchmark_passages(documents, table(spark, [], "item_id int, text string"), ["key"]).count() == len(DOCUMENTS)


def test_lines_are_kept_once(spark):
    line = " ".join(WORDS[:40])
    rows = [(1, f"{line}\nfirst\n\nfirst"), (2, f"first\n{line} more\nown"), (2, f"first\n{line} more\nown"), (3, None), (4, ""), (None, "null comes first")]
    documents = table(spark, [(a, b, 7) for a, b in rows], "doc_id long, text string, line int")
    found = line_dedup.drop_repeated_lines(documents)
    assert found.columns == ["doc_id", "text", "line", "n_dropped"]
    assert Counter((r.doc_id, r.text, r.n_dropped) for r in found.collect()) == Counter([
        (1, f"{line}\nfirst\n", 1), (2, "own", 2), (2, "own", 2), (3, None, 0), (4, "", 0), (None, "null comes first", 0),
    ])


def test_lines_with_a_changed_letter_are_repeats(spark):
    line = "the quick brown fox jumps over the lazy dog near the old mill"
    found = line_dedup.drop_repeated_lines(table(spark, [(1, line), (2, line.replace("lazy", "hazy")), (3, line.replace("quick brown", "slow grey"))]))
    assert {r.doc_id: r.n_dropped for r in found.collect()} == {1: 0, 2: 1, 3: 0}


def test_similar_lines_are_linked_whatever_else_shares_their_band(spark):
    for others in (10, 60):
        texts = [(n, f"{n * 7919} " * 12) for n in range(others)]
        line = "the quick brown fox jumps over the lazy dog near the old mill"
        texts[4], texts[7] = (4, line), (7, line.replace("lazy", "hazy"))
        lines = table(spark, texts, "a long, line string")
        one_band = line_dedup.with_signatures(lines).withColumn("bands", F.array(F.lit(1).cast("long")))
        found = line_dedup.similar_lines(one_band, lines)
        assert [tuple(r) for r in found.collect()] == [(4, 7)]


def test_lines_alike_by_brute_force_are_linked(spark):
    """Made-up lines of 20 to 400 characters, each with a copy in which some letters differ."""
    draw = random.Random(5)
    lines = []
    for n in range(400):
        line = "".join(draw.choice("etaoinsrhldcumfpgwybvk     ") for _ in range(20 + n))
        at = draw.sample(range(len(line)), 1 + len(line) // 60)
        lines += [line, "".join("x" if i in at else c for i, c in enumerate(line))]
    sets = [{line[i:i + 5] for i in range(len(line) - 4)} for line in lines]
    alike = {(n, n + 1) for n in range(0, 800, 2) if len(sets[n] & sets[n + 1]) >= 0.8 * len(sets[n] | sets[n + 1])}
    texts = table(spark, list(enumerate(lines)), "a long, line string")
    found = line_dedup.similar_lines(line_dedup.with_signatures(texts), texts)
    found = {tuple(r) for r in found.collect()}
    assert found <= alike and len(alike) > 200 and len(found) >= 0.97 * len(alike)


def test_many_variants_of_a_line_make_few_rows(spark, monkeypatch):
    """Variants of a made-up line, of which any two are alike but not similar enough to be linked."""
    draw, written, materialize = random.Random(3), [], line_dedup.materialize
    line = [draw.choice("etaoinsrhldcumfpgwybvk ") for _ in range(200)]

    def watched(rows, name):
        kept = materialize(rows, name)
        written.append(kept.count())
        return kept

    monkeypatch.setattr(line_dedup, "materialize", watched)
    variants = []
    for n in range(150):
        at = draw.sample(range(200), 5)
        variants.append((n, "".join(draw.choice("XYZQJ") if i in at else c for i, c in enumerate(line))))
    texts = table(spark, variants, "a long, line string")
    line_dedup.similar_lines(line_dedup.with_signatures(texts), texts)
    assert max(written) <= line_dedup.BANDS * len(variants)


def test_blank_lines_with_carriage_returns_stay(spark):
    found = line_dedup.drop_repeated_lines(table(spark, [(1, "one\r\n\r\n\r\ntwo\r\n\t")])).first()
    assert (found.text, found.n_dropped) == ("one\r\n\r\n\r\ntwo\r\n\t", 0)


def test_unlabelled_documents_are_kept_without_a_language(spark):
    rows = [(1, "some words", None), (2, "été", None), (3, "12 !", None), (4, None, None), (5, "", None)]
    found = corpus_pipeline.known_language(spark, table(spark, rows, "doc_id long, text string, lang string"), "")
    assert sorted(tuple(r) for r in found.collect()) == rows[:2]


def test_shards_are_even_with_a_hot_key(spark):
    rows = table(spark, [(1, "a")] * 70 + [(n, None) for n in range(40)] + [(None, "b")] * 5)
    found = sharding.assign_shards(rows, "doc_id", 4).collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter(tuple(r) for r in rows.collect())
    slots = {s: sorted(r.slot for r in found if r.shard == s) for s in range(4)}
    assert all(v == list(range(len(v))) and len(v) in (28, 29) for v in slots.values())
    assert sharding.assign_shards(table(spark, []), "doc_id", 4).count() == 0
