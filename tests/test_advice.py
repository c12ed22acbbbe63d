"""Advice sectioning checked against the rules written out in plain Python."""

from __future__ import annotations

import pytest

from tillflow.operators.advice import advice_sections
from tillflow.sources.tables import read_table


def _header(text):
    if "**" in text and "**:" in text:
        start = text.find("**")
        end = text.find("**:", start)
        return text[start + 2:end].strip(), text[end + 3:].strip()
    if ":" in text:
        before, after = text.split(":", 1)
        before = before.strip()
        if len(before) < 80 and "." not in before:
            return before.replace("**", ""), after.strip()
    return None, text.replace("**", "")


def _sections(text_id, merchant, body):
    out = []
    if body is None:
        return out
    paras = [p.strip() for p in body.split("\n\n") if p.strip()]
    for i, p in enumerate(paras, start=1):
        number = None
        if p.startswith(("1.", "2.", "3.", "4.", "5.")):
            kind, number, content = "numbered", int(p[0]), p.split(".", 1)[1].strip()
        elif p.startswith(("-", "•", "*")):
            kind, content = "bullet", p[1:].strip()
        else:
            kind, content = "plain", p
        header, body_text = _header(content)
        out.append((text_id, merchant, i, kind, number, header, body_text))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_plain_rules(spark, request, which):
    texts = read_table(spark, request.getfixturevalue(which), "advice_texts")
    want = [s for r in texts.collect() for s in _sections(r.text_id, r.merchant_id, r.body)]
    got = [tuple(r) for r in advice_sections(texts).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_edge_paragraphs(spark):
    # made-up replies for the test: empty, blank, odd separators and header shapes
    rows = [(1, "m", None), (2, "m", "   "), (3, "m", "a\r\n\r\nb\n\n\n\nc"),
            (4, "m", "**: starts with marker"), (5, "m", "• **Tip**: keep it short"),
            (6, "m", "3. Header. with dot: body"), (7, "m", "x" * 90 + ": long")]
    df = spark.createDataFrame(rows, "text_id bigint, merchant_id string, body string")
    want = [s for r in rows for s in _sections(*r)]
    got = [tuple(r) for r in advice_sections(df).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
