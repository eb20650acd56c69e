"""Near duplicates, repeated passages and benchmark overlap against brute force."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from packwatch.llm import simhash
from packwatch.llm.decontamination import find_contamination
from packwatch.llm.sentences import remove_repeats, sentences_of
from packwatch.llm.simhash import near_duplicates

DOCS = "doc_id long, text string, fingerprint string, component_id string, items string"


def documents(spark, texts, start=0):
    """Documents with columns named like those of the results."""
    return spark.createDataFrame([(start + i, text, "x", None, "y") for i, text in enumerate(texts)], DOCS)


def invented(seed, n=60):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 7))) for _ in range(n))


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("for_fewest_blocks", [10_000_000, 1])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, for_fewest_blocks):
    monkeypatch.setattr(simhash, "FOR_FEWEST_BLOCKS", for_fewest_blocks)
    base = invented(1, 400)
    near = [" ".join(w if i != k else "changed" for i, w in enumerate(base.split())) for k in range(0, 300, 3)]
    texts = [invented(s) for s in range(2, 40)] + [base, *near, base, None, "", "  \n", "One", "one", "É a b", "é a b"]
    prints = [slow_fingerprint(text) for text in texts]
    group = list(range(len(texts)))
    for i, one in enumerate(prints):
        for j, other in enumerate(prints[:i]):
            if (one ^ other).bit_count() <= 3 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: r for r in near_duplicates(documents(spark, texts)).collect()}
    assert [found[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [found[i].component_id for i in range(len(texts))] == group


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates(documents(spark, [])).count() == 0


def test_repeated_passages_stay_once(spark):
    passage = ". ".join(invented(s, 12) for s in range(5)) + "."
    alone = [f"{invented(s, 30)}. {invented(s + 100, 30)}.\n" for s in range(10, 14)]
    texts = [alone[0] + passage, alone[1] + passage + "\n" + invented(99, 5), passage, alone[2], None, "", "Ti. Er. Ti. Er."]
    rows = {r.doc_id: r for r in remove_repeats(documents(spark, texts)).collect()}
    assert rows[0].text == texts[0] and rows[3].text == texts[3]
    assert rows[1].text == alone[1] + invented(99, 5)
    assert rows[2].text == "" and rows[2].n_removed == 5
    assert rows[4].text is None and rows[5].text == "" and rows[6].text == texts[6]
    assert rows[0].items == "y"
    assert remove_repeats(documents(spark, [])).count() == 0


@pytest.mark.parametrize("text", ["", "One", "A b. C d!  E\n\nF? g", "...\n", "x.y z. \n"])
def test_sentences_give_the_text_back(text):
    assert b"".join(sentences_of(text.encode())).decode() == text


@pytest.mark.parametrize("block_bytes", [1 << 20, 150])
def test_benchmark_overlap_equals_brute_force(spark, block_bytes):
    items = [invented(1, 20), "Short one!", invented(2, 13), None, "...", invented(1, 20)]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [
        f"start {invented(1, 20).upper()} end", invented(3) + " short, ONE " + invented(4), invented(2, 12), None, "",
        invented(5, 800) + " " + invented(2, 13), "short one short one",
    ]
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    rows = {r.doc_id: r for r in find_contamination(documents(spark, texts), bench, block_bytes=block_bytes).collect()}
    for at, text in enumerate(texts):
        own, hit, owners = words(text), set(), set()
        for item, query in enumerate(map(words, items)):
            for k in range(max(1, len(query) - 12)):
                window = query[k : k + 13]
                for i in range(len(own) - len(window) + 1):
                    if window and own[i : i + len(window)] == window:
                        hit.update(range(i, i + len(window)))
                        owners.add(str(item))
        got = rows[at]
        assert (got.n_words, got.n_hit, got["items"]) == (len(own), len(hit), sorted(owners))
        assert got.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(own))


def test_texts_that_share_an_id_are_cut_apart(spark):
    first, second, third = (" ".join(invented(s, 30).split()) + "." for s in (71, 72, 73))
    rows = [(1, first), (2, f"{first}\n{second}"), (2, f"{third}\n{second[::-1]}")]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in found) == sorted([first, second, rows[2][1]])
