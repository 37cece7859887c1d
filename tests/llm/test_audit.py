"""Filter audits against filtering in every order, one document after the other."""

from __future__ import annotations

import re
from itertools import permutations

import pytest

from attrition.llm import audit

# Made-up texts: odd ones, copies, and one failing each filter alone.
LONG = " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(120))
TEXTS = [
    LONG, None, "", "short", LONG, LONG + " #", LONG.upper(), "same " * 150, LONG, LONG + " x|y", "", " \t\n", "É " * 101,
    "A" * 30000, LONG + " end", "short",
]


def plain_audit(docs, labels):
    """{(part, order, step): counts} by running the filters over the documents."""
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t, _ in docs}
    text = {i: t or "" for i, t, _ in docs}
    fails = {
        i: {
            "A": len(words[i]) < 100,
            "B": 100 * len(set(words[i])) < 80 * len(words[i]),
            "C": 100 * len(re.findall("[A-Z]", text[i])) > 10 * len(text[i]),
            "D": bool(re.search(r"[#$%&*|]", text[i])),
            "E": any(text[j] == text[i] for j in text if j < i),
        }
        for i in text
    }
    out = {}
    for part in {p or "" for _, _, p in docs}:
        ids = [i for i, _, p in docs if (p or "") == part]
        credit = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = ids
            for step, f in enumerate(order, 1):
                gone = [i for i in left if fails[i][f]]
                earlier = [i for i in ids if fails[i][f] and i not in left]
                left = [i for i in left if not fails[i][f]]
                credit[f] += len(gone)
                only = sum(fails[i][f] and sum(fails[i].values()) == 1 for i in ids)
                lost = [sum(labels.get(i, (0, 0))[k] == 1 for i in gone) for k in (0, 1)]
                out[part, "".join(order), step] = [len(left), len(gone), len(earlier), only, *lost]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(credit[order[step - 1]])
    return out


def test_audit_equals_filtering_in_every_order(spark):
    docs = [(i * 3, t, ["en", None, "de"][i % 3]) for i, t in enumerate(TEXTS)]
    labels = {i * 3: (i % 2, (i // 2) % 2) for i in range(0, 16, 3)}
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, lang string, part string")
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(3, None, None)], "doc_id long, quality int, toxic int")
    rows = audit.audit_filters(audit.document_failures(frame, marks), "ABCDE", ["good", "toxic"]).collect()
    got = {
        (r.part, r.filter_order, r.step): [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley]
        for r in rows
    }
    assert len(rows) == 3 * 600 and got == plain_audit(docs, labels)


def test_repeated_ids_and_missing_ids_are_no_copies(spark):
    rows = [(1, "a", "en"), (1, "a", "en"), (2, "a", "en"), (None, "a", "en"), (1, "b", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    found = audit.document_failures(docs, labels).collect()
    assert sorted((r.doc_id or 0, r.E) for r in found) == [(0, False), (1, False), (1, False), (1, False), (2, True)]
    assert audit.audit_filters(audit.document_failures(docs.limit(0), labels), "ABCDE").count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5])
def test_swaps_visit_every_order_once(n):
    order = list(range(n))
    seen = [tuple(order)]
    for k in audit.swaps_through_all_orders(n):
        order[k], order[k + 1] = order[k + 1], order[k]
        seen.append(tuple(order))
    assert sorted(seen) == sorted(permutations(range(n)))
