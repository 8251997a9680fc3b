"""Tokenizer parity, page extraction, language and vector search."""

import os
import random
import struct
import time
from html.parser import HTMLParser

import numpy as np
import pytest

from cohortlake.llm import labelled_pages, language_id, main_text, neighbour_graph
from cohortlake.llm.page_tree import read_page
from cohortlake.llm.sentencepiece_codec import SentencePieceCodec, encode_documents

TEXTS = ["", "a", " a", "  two  blanks ", "line\nbreak\ttab", "naïve façade ☃ 日本語", "<s> </s> <unk> <0x0A>", "x" * 5000,
         "\x00\x01", "🏳️‍🌈"]


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_codec_agrees_with_the_sentencepiece_library(model_path):
    import sentencepiece
    rng = random.Random(3)
    texts = TEXTS + ["".join(rng.choice(" ab\n▁é☃<s>the1") for _ in range(rng.randint(1, 60))) for _ in range(500)]
    with open(model_path, "rb") as file:
        codec = SentencePieceCodec(file.read())
    other = sentencepiece.SentencePieceProcessor(model_file=model_path)
    expected = other.encode(texts)
    assert [ids.tolist() for ids in codec.encode(texts)] == expected
    assert [codec.decode(ids) for ids in expected] == other.decode(expected)


def message(*fields):
    """A protobuf message of (number, value) fields: bytes, text, whole numbers and 32-bit floats."""
    out = b""
    for number, value in fields:
        if isinstance(value, float):
            out += bytes([number * 8 + 5]) + struct.pack("<f", value)
            continue
        value = value.encode() if isinstance(value, str) else value
        size = value if isinstance(value, int) else len(value)
        tag, digits = number * 8 + (0 if isinstance(value, int) else 2), b""
        for n in (tag, size):
            while n > 127:
                digits, n = digits + bytes([n & 127 | 128]), n >> 7
            digits += bytes([n])
        out += digits + (b"" if isinstance(value, int) else value)
    return out


@pytest.mark.parametrize("squeeze", [0, 1])
@pytest.mark.parametrize("byte_fallback", [0, 1])
def test_unigram_models_agree_with_the_sentencepiece_library(byte_fallback, squeeze):
    import sentencepiece
    rng = random.Random(8)
    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3)]
    pieces += [(f"<0x{b:02X}>", 0.0, 6) for b in range(256)] if byte_fallback else []
    # Made-up pieces and scores: every letter, then random longer pieces.
    words = {"▁", *"abcdes<>/"} | {"▁" * rng.randint(0, 1) + "".join(rng.choices("abcdes", k=rng.randint(2, 4)))
                                   for _ in range(150)}
    pieces += [(w, -rng.uniform(2, 12), 1) for w in sorted(words)]
    model = b"".join(message((1, message((1, p), (2, s), (3, kind)))) for p, s, kind in pieces)
    model += message((2, message((3, 1), (35, byte_fallback))), (3, message((1, "identity"), (3, 1), (4, squeeze), (5, 1))))
    texts = ["", "abc de", "<s>", "a<s>b </s>", "<0x41>", "<unk>", "\nabc\n", "\t a  b \n", " ", "  ", "xé☃ yy", "▁a"]
    other, codec = sentencepiece.SentencePieceProcessor(model_proto=model), SentencePieceCodec(model)
    assert [i.tolist() for i in codec.encode(texts)] == other.encode(texts)
    # "aaa" is equally likely as "a aa" and "aa a", so random texts may differ in the order of such pieces.
    texts = ["".join(rng.choices("abcdes <>x\n", k=rng.randint(1, 40))) for _ in range(300)]
    for mine, theirs in zip(codec.encode(texts), other.encode(texts)):
        assert sorted(mine.tolist()) == sorted(theirs) and codec.decode(mine) == codec.decode(theirs)


def test_a_full_word_cache_changes_nothing(model_path, monkeypatch):
    with open(model_path, "rb") as file:
        codec = SentencePieceCodec(file.read())
    rng = random.Random(4)
    portions = [["".join(rng.choices("abc ", k=80)) for _ in range(20)] + ["x" * 99] for _ in range(6)]
    expected = [[i.tolist() for i in codec.encode(p)] for p in portions]
    monkeypatch.setattr("cohortlake.llm.sentencepiece_codec.CACHED_WORDS", 10)
    assert [[i.tolist() for i in codec.encode(p)] for p in portions] == expected


def test_encoding_restores_every_text(table, model_path):
    with open(model_path, "rb") as file:
        got = encode_documents(table([*enumerate(TEXTS), (99, None)]), file.read()).collect()
    assert len(got) == len(TEXTS) + 1 and all(r.restored and r.n_tokens == len(r.token_ids) for r in got)


@pytest.fixture(scope="module")
def content_model():
    return main_text.fit(labelled_pages.PAGES)


@pytest.mark.parametrize("html, text", [
    ("<nav><a href='/'>Home</a></nav><article><h1>A &amp; B</h1><p>First\n  part.<p>To.</article><footer>x</footer>",
     "A & B\nFirst part.\nTo."),
    ("<article><p>Body text of the story.</p><section class='comments'><p>I liked this one.</p></section></article>",
     "Body text of the story."),
    ("<article><script>var t='</p>';</script><p>Only this.</p><form><label>Mail</label></form></article>", "Only this."),
    ("<body><noscript>Please enable scripts.</noscript><article><p>Here <math><mi>E</mi><mo>=</mo><mn>1</mn></math> holds."
     "</p><object data='c'><p>A chart of the floods.</p></object><noscript><p>A picture of a river.</p></noscript></article>",
     "Here E=1 holds.\nA chart of the floods.\nA picture of a river."),
    ("<article><p title='it's here'>First of all parts.</p><p class=\"a\"\">It's the second part.</p><p>Last part.</p></article>",
     "First of all parts.\nIt's the second part.\nLast part."),
    ("", ""), ("<", "<"[:0]),
])
def test_main_text(content_model, html, text):
    assert content_model.extract(html) == text


class PlainText(HTMLParser):
    """All text of a page, as the standard library's parser sees it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.text = ""

    def handle_data(self, data):
        self.text += data


def test_broken_pages_keep_all_text_and_no_markup():
    rng = random.Random(5)
    pieces = ["<p>", "</p>", "<div class='x'>", "</div>", "<b title='it's'>", "</b>", '<p class="a"">', "<i a=b\"c>", "</i>",
              "<li>", "<td x = 'y>z'>", "<br/>", "<!-- a > b -->", "<!DOCTYPE x>", "</nothing>", "a < b", "it's", '"quoted"', "&amp;", "x=y",
              "<a href=/p?a=1&b='2'>", "</a>", "<table>", "</table>", "<ul>", "</ul>"]
    for _ in range(400):
        html = " ".join(rng.choice(pieces) for _ in range(rng.randint(1, 40)))
        other = PlainText()
        other.feed(html)
        other.close()
        assert "".join("".join(text for _, text in read_page(html).blocks).split()) == "".join(other.text.split()), html


@pytest.mark.parametrize("piece", ["<div>", "<a ", "<p><table>", "<p title='", "<!-- ", "</", "<script>", "<li><b>x"])
def test_time_grows_in_proportion_to_the_page(piece):
    def seconds(n):
        start = time.process_time()
        read_page(piece * n)
        return time.process_time() - start
    seconds(1000)
    assert seconds(80_000) < 30 * max(seconds(8_000), 0.01)


def test_language_with_few_or_no_known_languages(table):
    pages = table([(1, "http://a.example/1", "<html lang='en'>the house"), (2, None, None)], "page_id long, url string, html string")
    docs = table([(1, "the house", "en"), (2, None, "en"), (3, "x", None)], "doc_id long, text string, lang string")
    for known, expected in ((docs, "en"), (docs.limit(0), None)):
        got = language_id.identify_language(pages, language_id.fit_on_sample(known)).collect()
        assert [r.language for r in got] == [expected] * 2


def test_language_evidence_is_fused(table):
    samples = {"en": ["the cat and the dog went with them to the house"] * 5,
               "de": ["der hund und die katze gingen mit ihnen in das haus"] * 5}
    pages = table([(1, "http://a.example/1", "<html lang='en'>the house and the dog"),
                   (2, "http://b.example/2", "<html lang='de'>das haus und der hund"),
                   (3, "http://b.example/3", None), (4, None, "der hund und die katze"), (5, "http://b.example/4", "")],
                  "page_id long, url string, html string")
    got = {r.page_id: r for r in language_id.identify_language(pages, language_id.fit_texts(samples)).collect()}
    assert [got[k].language for k in (1, 2, 4)] == ["en", "de", "de"]
    assert len(got) == 5 and all(0 <= r.probability <= 1 for r in got.values())


def test_neighbours_match_brute_force(table):
    rng = np.random.default_rng(0)
    x = np.round(rng.normal(size=(300, 8)), 3)
    x[200:240] = x[100]
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    odd = [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [None] * 8)]
    got = neighbour_graph.nearest_neighbours(table(rows + odd, "vec_id long, embedding array<double>"),
                                             lambda i: i % 50 == 0).collect()
    hits = 0
    for q in range(0, 300, 50):
        d = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        d[q] = np.inf
        expected = np.lexsort((np.arange(300), d))[:10].tolist()
        mine = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        assert [r.score for r in mine] == pytest.approx([d[r.vec_id] for r in mine])
        hits += len(set(expected) & {r.vec_id for r in mine})
    assert hits >= 54


def nearest_by_brute_force(x, q, k):
    d = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
    d[q] = np.inf
    return np.lexsort((np.arange(len(x)), d))[:k].tolist()


def found_neighbours(table, x, is_query, k=10):
    rows = table([(n, v.tolist()) for n, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {}
    for r in sorted(neighbour_graph.nearest_neighbours(rows, is_query, k).collect(), key=lambda r: r["rank"]):
        found.setdefault(r.query_id, []).append(r.vec_id)
    return found


def test_neighbours_outside_a_tight_cluster_are_found(table):
    rng = np.random.default_rng(2)
    x = np.repeat(rng.normal(size=(60, 16)), 25, axis=0) + rng.normal(size=(1500, 16)) / 1000
    found = found_neighbours(table, x, lambda i: i % 100 == 0, k=40)
    assert found == {q: nearest_by_brute_force(x, q, 40) for q in range(0, 1500, 100)}


@pytest.mark.parametrize("apart, longest", [(1e-4, 1), (1e-9, 1), (1, 1e7)])
def test_neighbours_among_near_copies_and_beside_a_long_vector(table, apart, longest):
    rng = np.random.default_rng(3)
    x = rng.normal(size=16) + apart * rng.normal(size=(1000, 16))
    x[7] *= longest
    found = found_neighbours(table, x, lambda i: i % 100 == 0)
    assert found == {q: nearest_by_brute_force(x, q, 10) for q in range(0, 1000, 100)}
