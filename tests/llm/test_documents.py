"""Fingerprints, archives, packing and page text on small rows."""

from __future__ import annotations

import io
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from packwatch.llm.fingerprints import chunk_sets, containment, fingerprint, pack_chunks, share_contained
from packwatch.llm.packing import BestFit, packed_documents
from packwatch.llm.pages import Node, extract_all, main_text, match_trees
from packwatch.llm.tokens import read_ranks, tokenizer, vocabulary_path
from packwatch.llm.warc import encode_record, read_archives, read_records, sha1_base32, write_archives
from packwatch.sources import sinks
from tests.llm.test_near_copies import documents, invented


def test_fingerprints_resist_shifts(spark):
    text = invented(1, 900)
    one, shifted, other, empty = map(pack_chunks, chunk_sets([t.encode() for t in (text, "new start " + text, invented(2, 900), "")]))
    assert share_contained(one, shifted) > 0.95 and share_contained(one, other) < 0.05
    assert (share_contained(empty, empty), share_contained(empty, one), share_contained(one, empty)) == (1.0, 0.0, 0.0)
    rows = documents(spark, [text, text, None]).select(fingerprint("text").alias("f")).select("f", containment("f", "f").alias("same")).collect()
    assert [r.f for r in rows] == [one, one, empty] and all(r.same == 1 for r in rows)


def test_archives_round_trip(spark):
    pages = [(3, "http://a/ x", "same"), (1, None, "same"), (2, "http://b/", None), (4, "http://b/", ""), (5, "http://c/", "ü" * 9_000_000)]
    path = f"{sinks.run_folder(spark, 'test-archives')}/warc"
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    rows = {r.record_id[-1]: r for r in read_archives(spark, path).collect()}
    assert all(r.is_valid for r in rows.values()) and len(rows) == 5
    assert [rows[k].record_type for k in "12345"] == ["response", "response", "revisit", "revisit", "response"]
    assert rows["3"].refers_to == "urn:page:1" and rows["3"].payload_bytes == 4 and rows["3"].payload is None
    assert bytes(rows["5"].payload).decode() == pages[4][2] and rows["3"].payload_digest == sha1_base32(b"same")


def test_archives_are_cut_by_size(spark):
    """The payloads are random on purpose, so that they don't compress."""
    pages = [(i, "http://a/", "".join(random.Random(i).choices("0123456789abcdef", k=20_000))) for i in range(40)]
    path = f"{sinks.run_folder(spark, 'test-archive-size')}/warc"
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path, archive_bytes=50_000)
    assert max(r.length for r in spark.read.format("binaryFile").load(path).select("length").collect()) <= 50_000
    found = {r.record_id: bytes(r.payload).decode() for r in read_archives(spark, path).collect()}
    assert found == {f"urn:page:{i}": html for i, _, html in pages}


def test_no_pages_give_no_records(spark):
    path = f"{sinks.run_folder(spark, 'test-no-archives')}/warc"
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert read_archives(spark, path).count() == 0


def test_damaged_archives_are_noticed():
    """The archive is made up and then cut off or altered on purpose."""
    first, second = (encode_record(i, "http://a/", b"text" * 99, None, "2026-01-01T00:00:00Z") for i in (1, 2))
    read = lambda data: [r.is_valid for r in read_records(io.BytesIO(data))]
    assert read(first + second) == [True, True]
    assert read(first + second[:-30]) == [True, False]
    altered = zlib.compress(zlib.decompress(second, 31).replace(b"texttext", b"textTEXT", 1), wbits=31)
    assert read(first + altered) == [True, False]


def test_packing_places_every_token_once(spark):
    texts = [invented(s, 40 * s) for s in range(30)] + [None, "", "don't <|endoftext|>"]
    reference = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    encode = lambda text: reference.encode(text, add_special_tokens=False).ids
    tokens, bins = defaultdict(list), defaultdict(list)
    for r in packed_documents(documents(spark, texts)).collect():
        tokens[r.doc_id].append((r.start, r.ids))
        bins[r.sequence_id].append((r.offset, r.length))
    for at, text in enumerate(texts):
        assert [i for _, ids in sorted(tokens[at]) for i in ids] == [*encode(text or ""), 2]
    for pieces in bins.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(bins) <= 1.05 * sum(n for pieces in bins.values() for _, n in pieces) / 1024 + 1


def test_very_long_white_space_is_tokenized_like_any_other():
    expected = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    encode = tokenizer(read_ranks(vocabulary_path()))
    space = " \n\u3000" * 400_000
    for text in (f"one{space}two", f"{space}\n", f"a{space} b{space}\tc", "a  b "):
        assert encode(text) == expected.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("low, high", [(300, 700), (1, 1024)])
def test_a_task_packs_as_well_as_with_all_bins_open(low, high):
    lengths = sorted(np.random.default_rng(4).integers(low, high + 1, 25_000).tolist(), reverse=True)
    used = []
    for bins in (BestFit(1024), BestFit(1024, open_bins=len(lengths))):
        for length in lengths:
            bins.place(length)
        used.append(bins.n_bins)
    assert used[0] <= 1.01 * used[1]


def test_the_fullest_bin_closes_first():
    bins = BestFit(10, open_bins=2)
    assert [bins.place(n) for n in (6, 7, 5, 4, 3)] == [(0, 0), (1, 0), (2, 0), (0, 6), (2, 5)]


def test_main_text_without_named_parts(spark):
    """Made-up pages whose template has no telling names."""
    page = "<div><b>Site of all</b></div><div><h2>T{0}</h2><div>Read &amp; enjoy</div><p>{1}<p>{2} <i>x</i>\n y<br>z</div><div>Contact us</div>"
    texts = [(invented(s, 50), invented(s + 50, 50)) for s in range(6)]
    found = list(extract_all([page.format(i, *text) for i, text in enumerate(texts)]))
    assert found == [f"T{i}\n{a}\n{b} x y z" for i, (a, b) in enumerate(texts)]


def test_main_text_of_odd_pages(spark):
    clutter = '<article><h1>A&lt;b</h1><p>One</p><aside>no</aside><div class="cookie-notice">no</div></article><section id="comments"><p>no</p></section>'
    rows = [(1, None, None), (2, "http://a/", ""), (3, "http://a/", clutter), (4, "bad url", "<p>unclosed <b"), (5, "http://A/", "<script>x</script>")]
    found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {1: "", 2: "", 3: "A<b\nOne", 4: "unclosed <b", 5: ""}


def test_main_text_keeps_heading_and_lead_around_the_core():
    """Made-up pages."""
    texts = [(f"Title {s}", invented(s, 12), invented(s + 50, 200)) for s in range(6)]
    for page in ("<div class=page><h1>{}</h1><p>{}</p><div class=body><p>{}</p></div></div>", "<main><h1>{}</h1><p>{}</p><article><p>{}</p></article></main>"):
        assert list(extract_all([page.format(*text) for text in texts])) == ["\n".join(text) for text in texts]


def test_main_text_of_copies():
    """Made-up copies of one page, also with a counter that differs."""
    text = invented(1, 200)
    page = "<div><div class=by>By A</div><div class=body><p>{}</p></div><div class=count>{}</div></div>"
    assert all(text in found for found in extract_all([page.format(text, 7)] * 5))
    assert all(text in found for found in extract_all([page.format(text, n) for n in range(5)]))


def test_main_text_in_wrappers_named_after_clutter():
    """Made-up pages."""
    text = invented(1, 200)
    for name in ("content has-sidebar", "no-sidebar", "layout-with-nav", "sidebar-layout"):
        for page in ("<div class='{}'><article><p>{}</p></article><div class=sidebar><p>no</p></div></div>", "<div class='{}'><p>{}</p><div class=sidebar><p>no</p></div></div>"):
            assert list(extract_all([page.format(name, text)])) == [text]


def test_the_other_pages_of_a_host_show_what_is_template():
    """Made-up pages without telling names or tags."""
    page = "<div><h2>T{0}</h2><p>{1}</p><p>Write to us for more of this</p><p>{2}</p></div>"
    texts = [(invented(s, 40), invented(s + 50, 40)) for s in range(5)]
    pages = [page.format(i, *text) for i, text in enumerate(texts)]
    assert list(extract_all(pages)) == [f"T{i}\n{a}\n{b}" for i, (a, b) in enumerate(texts)]
    assert list(extract_all(pages[:1])) == [f"T0\n{texts[0][0]}\nWrite to us for more of this\n{texts[0][1]}"]


def test_deeply_nested_pages():
    """Made-up pages."""
    deep = lambda text: "<div>" * 10_000 + f"<p>{text}</p>" + "</div>" * 10_000
    assert list(extract_all([deep("One"), deep("Two"), "<p>Three"])) == ["One", "Two", "Three"]


def slow_match(one, other):
    """Size of the largest matching of two trees, by trying every alignment of siblings."""
    if one.label != other.label:
        return 0

    def align(left, right):
        if not left or not right:
            return 0
        size = slow_match(left[0], right[0])
        return max(align(left[1:], right), align(left, right[1:]), size and size + align(left[1:], right[1:]))

    return 1 + align(list(one.children.values()), list(other.children.values()))


def test_tree_matching_equals_a_slow_matcher():
    draw = random.Random(2)

    def tree(depth):
        node = Node(("", ""), None)
        nodes = [(node, depth)]
        for parent, left in nodes:
            for name in draw.sample("abcde", draw.randint(0, 4) if left else 0):
                nodes.append((parent.child((name,)), left - 1))
        return node

    for _ in range(60):
        one, other = tree(3), tree(3)
        pairs = match_trees(one, other)
        assert len(pairs) == slow_match(one, other)
        partner = {id(a): b for a, b in pairs}
        assert all(a.label == b.label and (a.parent is None or partner[id(a.parent)] is b.parent) for a, b in pairs)
