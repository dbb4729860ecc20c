"""Single-text functions of the corpus operations. All texts, credentials and pages here are made up."""

import random
import string
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from retailstar.llm import bpe, fingerprint, language, main_text, secret_scan, sharding, toxicity


@pytest.fixture(scope="module")
def tokenizer():
    library = Tokenizer.from_file(bpe.default_tokenizer())
    library.no_padding()
    library.no_truncation()
    return bpe.BytePairs(bpe.default_tokenizer()), library


@settings(deadline=None, max_examples=300)
@given(text=st.text(st.characters(exclude_categories=["Cs", "Cn", "Co"]), max_size=60) | st.text("aAbBéÉßΣσς' stT12½日😀!?<|>\n", max_size=60))
def test_encoding_equals_the_tokenizers_library(tokenizer, text):
    own, library = tokenizer
    ids = own.encode(text)
    expected = library.encode(text, add_special_tokens=False).ids
    assert list(memoryview(ids).cast("I")) == expected
    assert own.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_special_tokens_in_a_text_are_one_token_each(tokenizer):
    own, library = tokenizer
    text = "<|startoftext|>Hello<|endoftext|>"
    assert list(memoryview(own.encode(text)).cast("I")) == library.encode(text, add_special_tokens=False).ids
    assert own.encode(None) == own.encode("") == b""


def test_secret_kinds_and_places():
    scanner = secret_scan.SecretScanner(secret_scan.default_ranks())
    assert scanner.scan(None) == scanner.scan("") == scanner.scan("password = short") == []
    assert scanner.scan('é API_key: "abcdefghijkl"') == [("assign", 2, 24)]
    assert scanner.scan("AKIA" + "Q7" * 7) == [("access", 0, 18)]
    assert scanner.scan("x 0123456789abcdef") == [("hex", 2, 18)]
    assert [k for k, _, _ in scanner.scan("see xQ9zKf3LmW8vRt2YpB6nJd4H now")] == ["random"]
    assert scanner.scan("internationalisation-and-localisation") == []


def test_random_keys_of_each_alphabet_are_found():
    scanner, made_up = secret_scan.SecretScanner(secret_scan.default_ranks()), random.Random(3)
    lower, upper = string.ascii_lowercase + string.digits, string.ascii_uppercase + string.digits
    for alphabet in (lower, upper, string.ascii_letters + string.digits):
        for length in (20, 24, 32, 40):
            keys = ["".join(made_up.choices(alphabet, k=length)) for _ in range(500)]
            assert sum(not scanner.scan(key) for key in keys) <= 10
    assert scanner.scan("Donaudampfschifffahrtsgesellschaft incomprehensibilities") == []


def test_paths_and_times_are_not_secrets_but_keys_in_them_are():
    """The keys are made up for the test."""
    scanner = secret_scan.SecretScanner(secret_scan.default_ranks())
    for text in ("/usr/lib/x86_64-linux-gnu/libc", "src/app/ui/js/lib/v2/index", "2024-01-15T10-30-00Z-us-east-1"):
        assert scanner.scan(text) == []
    assert scanner.scan("api/v1/k7x2q9z4w8v3t6y1p5n0j/info") == [("random", 7, 28)]
    assert scanner.scan("xQ9z/Kf3LmW8vRt2/YpB6nJd4HcT7s") == [("random", 0, 30)]


def test_many_findings_take_linear_time():
    scanner = secret_scan.SecretScanner(secret_scan.default_ranks())
    unit = "x 0123456789abcdef xQ9zKf3LmW8vRt2YpB6nJd4H "
    started = time.perf_counter()
    found = scanner.scan(unit * 20_000)
    assert len(found) == 40_000 and time.perf_counter() - started < 20


def test_headings_with_anchors_stay_in_the_article():
    page = '<article><h2 id="related-work">Related work</h2><p>One two three</p><h2 id=search>Search</h2><p>Four</p></article>'
    assert main_text.main_text(page, main_text.PageWeights()) == "Related work\nOne two three\nSearch\nFour"


def test_main_text_of_an_article_with_menus_around_it():
    page = (
        '<html><nav><a href="/a>b">Menu</a></nav><div class="ad">Buy now</div><article><h1>A &amp; B</h1>'
        "<p>One\n <b>two</b><br>three<p>Four<!-- no --><script>var t='</p>'</script></article>"
        "<section id=comments>Nice</section><footer>End</footer>"
    )
    weights = main_text.learn_weights([page] * 3)
    assert main_text.main_text(page, weights) == "A & B\nOne two three\nFour"
    assert main_text.main_text(page, main_text.PageWeights()) == "A & B\nOne two three\nFour"
    assert [main_text.main_text(p, weights) for p in (None, "", "<p>")] == ["", "", ""]


def test_main_text_inside_of_wrappers_named_after_what_is_beside_it():
    text = "One two three four five six seven eight nine ten eleven twelve"
    for page in (
        f'<div class="layout has-sidebar"><article><p>{text}</p></article><div class=sidebar>Links</div></div>',
        f'<article class="post comments-open"><p>{text}</p></article><div id=comments><p>{text} {text}</p></div>',
        f'<form id=page><div class="header-fixed"><p>{text}</p></div><div class=menu>Home</div></form>',
    ):
        assert main_text.main_text(f"<html><body>{page}</body></html>", main_text.PageWeights()) == text


def test_language_of_words_in_mixed_text():
    rows = [("the cat and the dog run with that", "en"), ("der hund und die katze nicht mit dem", "de")] * 20
    labeller = language.Labeller(language.train(rows))
    found = labeller.label([None, "12 !", "the dog and the cat", "der hund und die katze the cat and the dog run"])
    assert [f[0] for f in found[:3]] == ["und", "und", "en"]
    assert [run[0] for run in found[3][2]] == ["de", "en"]
    assert language.Labeller(language.train([])).label(["the"])[0][0] == "und"


def test_language_of_long_runs_of_letters():
    draw = random.Random(4)
    one, other = ("".join(draw.choices(letters, k=900)) for letters in ("\u65e5\u6708\u706b\u6c34", "\u6728\u91d1\u571f\u661f"))
    labeller = language.Labeller(language.train([(one[i:i + 90], "a") for i in range(0, 900, 90)] + [(other[i:i + 90], "b") for i in range(0, 900, 90)]))
    assert [f[0] for f in labeller.label([one, other, one[:50] + other, other[:50] + one])] == ["a", "b", "b", "a"]


def test_toxicity_separates_held_out_texts():
    plain = [f"the river runs past house number {n} and the old mill" for n in range(60)]
    rude = [f"{t} you grumblefink and snortwaddle" for t in plain]
    scorer = toxicity.Scorer(toxicity.train([(t, 0) for t in plain[:40]] + [(t, 1) for t in rude[:40]]))
    assert all(scorer.score(t) < 0.5 for t in plain[40:]) and all(scorer.score(t) >= 0.5 for t in rude[40:])
    assert 0 <= scorer.score(None) == scorer.score("") < 0.5
    assert toxicity.Scorer(toxicity.train([])).score("x") <= 0.5


def test_fingerprints_of_edited_texts_stay_near(spark):
    words = [f"word{n}" for n in range(200)]
    one, edited, other = (fingerprint.fingerprint(set(w), frozenset()) for w in (words, words[20:] + ["new"], [w + "x" for w in words]))
    pairs = spark.createDataFrame([(one, one), (one, edited), (one, other), (fingerprint.EMPTY * 80, other)], "a string, b string")
    same, near, far, none = (r[0] for r in pairs.select(fingerprint.fingerprint_likeness(F.col("a"), F.col("b"))).collect())
    assert same == 1 > near > far >= 0 == none
    assert fingerprint.fingerprint(set(), frozenset()) == fingerprint.EMPTY * 80


@given(counts=st.dictionaries(st.integers(0, sharding.CELLS * sharding.PARTS - 1), st.integers(1, 500), max_size=60))
def test_bounded_loads_place_every_row_once(counts):
    ranges = sharding.bounded_loads(counts, 5)
    for part, n in counts.items():
        own = sorted((a, b) for p, a, b, _, _ in ranges if p == part)
        assert own[0][0] == 0 and own[-1][1] == n and all(x[1] == y[0] for x, y in zip(own, own[1:]))
    sizes = [sum(b - a for _, a, b, s, _ in ranges if s == shard) for shard in range(5)]
    assert max(sizes) - min(sizes) <= 1
