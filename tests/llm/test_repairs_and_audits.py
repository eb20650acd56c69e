"""Repeated bytes, filter overlaps and repaired conversations against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations, product

from packwatch.llm.byte_repeats import remove_repeated_bytes
from packwatch.llm.conversations import repair_conversations
from packwatch.llm.filter_audit import audit_filters
from tests.llm.test_near_copies import documents, invented


def slow_repeats(texts):
    """Kept bytes of every text, by comparing all its strings of 200 bytes."""
    data = [(text or "").encode() for text in texts]
    seen = Counter(text[i : i + 200] for text in data for i in range(len(text) - 199))
    kept = []
    for text in data:
        gone = set()
        for i in range(len(text) - 199):
            if seen[text[i : i + 200]] > 1:
                gone.update(range(i, i + 200))
        runs = sum(i - 1 not in gone for i in gone)
        kept.append((bytes(b for i, b in enumerate(text) if i not in gone), len(gone), runs))
    return kept


def test_repeated_bytes_equal_brute_force(spark):
    draw, base = random.Random(5), invented(1, 500)
    texts = [invented(s, 80) for s in range(2, 8)]
    for size in (199, 200, 201, 240, 700):
        at = draw.randrange(len(base) - size)
        texts += [invented(size + k, 30) + base[at : at + size] + invented(size + k + 7, draw.randrange(1, 40)) for k in (1, 2, 3)]
    texts += [base, base, base[:900] + "é" + base[900:], "ab" * 300, "Of " * 90, "x" * 199, "y" * 200, None, "", invented(99, 3), base[:1] + "é" * 150]
    found = remove_repeated_bytes(documents(spark, texts).withColumnRenamed("items", "n_spans"))
    rows = {r.doc_id: (bytes(r.kept_bytes), r.n_removed, r.n_spans) for r in found.collect()}
    assert [rows[i] for i in range(len(texts))] == slow_repeats(texts)


def test_repeated_bytes_of_odd_tables(spark):
    text = invented(3, 90)
    rows = spark.createDataFrame([(None, text), (None, text), (1, text), (1, invented(4, 90)), (1, None)], "doc_id long, text string")
    assert sorted(r.n_removed for r in remove_repeated_bytes(rows).collect()) == [0, 0, *[len(text)] * 3]
    assert remove_repeated_bytes(documents(spark, [])).count() == 0


def slow_audit(rows, labels):
    """The audit by applying every order of filters to sets of documents."""
    first = {}
    for doc_id, text, _ in rows:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    fails = {}
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        checks = (len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                  bool(re.search(r"[#$%&*|]", text)), doc_id > first[text])
        fails[doc_id] = {name for name, failed in zip("ABCDE", checks, strict=True) if failed}
    found = {}
    for part in {source or "" for _, _, source in rows}:
        ids = {doc_id for doc_id, _, source in rows if (source or "") == part}
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, name in enumerate(order, 1):
                failing = {i for i in ids if name in fails[i]}
                gone = left & failing
                left -= gone
                shapley[name] += len(gone)
                found[part, "".join(order), step] = [
                    len(left), len(gone), len(failing - gone), sum(fails[i] == {name} for i in ids),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone), name,
                ]
        for (own, _, _), row in found.items():
            if own == part:
                row[-1] = shapley[row[-1]]
    return {key: tuple(row) for key, row in found.items()}


def test_filter_audit_equals_brute_force(spark):
    texts = [invented(s, 60) for s in range(6)] + ["one two " * 40, invented(1, 60), "A B C", "x # y", invented(2, 60).upper(), None, "", "É " * 60, invented(70, 55) + " *"]
    rows = [(i, text, (None, "web", "x")[i % 3]) for i, text in enumerate(texts)]
    labels = {i: (i % 2, int(i % 5 == 0)) for i in range(0, len(rows), 2)} | {7: (1, None)}
    found = audit_filters(
        spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, source string, part string"),
        spark.createDataFrame([(i, *marks) for i, marks in labels.items()] * 2, "doc_id long, quality int, toxic int"),
    )
    got = {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley) for r in found.collect()}
    assert got == slow_audit(rows, labels)


def test_filter_audit_of_an_empty_table(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(spark.createDataFrame([], "doc_id long, text string, source string"), labels).count() == 0


def slow_repair(turns):
    """Cost, audit and repaired turns by trying all edits of all turns."""
    best, seen, faults = None, set(), []
    for role, text in turns:
        stripped = text.strip(" \t\r\n")
        faults.append("gone" if not stripped or (role, text) in seen else "cut" if stripped[-1] not in ".!?" else "")
        seen.add((role, text))
    inserts = [(), ("Iu",), ("Ia",), ("Iu", "Ia"), ("Ia", "Iu")]
    options = [[(*more, edit) for more in inserts for edit in ("D", *(() if fault == "gone" else ("K", "Ru", "Ra")))] for fault in faults]
    for chosen in product(*options, inserts):
        cost, audit, result = 0, "", []
        for i, edits in enumerate(chosen):
            for edit in edits:
                audit += edit[0]
                cost += {"D": 2, "K": 0, "R": 1, "I": 5}[edit[0]] + 5 * (edit[0] in "KR" and faults[i] == "cut")
                role = turns[i][0] if edit == "K" else {"u": "user", "a": "assistant"}.get(edit[1:])
                if edit != "D":
                    result.append((role, "" if edit[0] == "I" else turns[i][1]))
        if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in result)) and (best is None or (cost, audit) < best[:2]):
            best = cost, audit, result
    return best


def test_conversation_repairs_equal_brute_force(spark):
    """The turns are made up."""
    draw = random.Random(8)
    conversations = [
        [(draw.choice(["system", "user", "assistant", "assistant", "user", "tool"]), draw.choice(["Yes.", "No!", "well", " ", "Why?", "So."])) for _ in range(draw.randint(1, 3))]
        for _ in range(60)
    ]
    rows = [(i, t, *turn, "x") for i, turns in enumerate(conversations) for t, turn in enumerate(turns)]
    found = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")).collect()}
    for i, turns in enumerate(conversations):
        assert (found[i].cost, found[i].audit, [(t.role, t.text) for t in found[i].repaired]) == slow_repair(turns)


def test_long_and_odd_conversations(spark):
    """The turns are made up."""
    rows = [(1, t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(1001)]
    rows += [(None, None, None, None), (None, 3, "user", "Hi."), (None, 5, "assistant", "Ho")]
    found = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert found[1].cost == 2 and len(found[1].repaired) == 1000 and found[1].audit == "K" * 1000 + "D"
    odd = found[None]
    assert (odd.gaps, odd.blank, odd.duplicate, odd.truncated, odd.illegal, odd.cost, odd.audit) == (1, 1, 0, 1, 1, 6, "DDD")
    assert repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
